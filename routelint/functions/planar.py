"""Planar point and segment geometry as arithmetic SQL expressions that support Spark codegen."""

from __future__ import annotations

from typing import NamedTuple

from routelint.functions.values import double


class Point(NamedTuple):
    """SQL expressions for a point's coordinates."""

    x: str
    y: str

    @classmethod
    def of(cls, vertex: str) -> Point:
        return cls(f"{vertex}.x", f"{vertex}.y")


class Segment(NamedTuple):
    """SQL expressions for a segment's endpoints."""

    start: Point
    end: Point

    @classmethod
    def of(cls, prefix: str = "") -> Segment:
        """Build a segment from the columns x1, y1, x2 and y2, each prefixed with ``prefix``."""
        return cls(
            Point(f"{prefix}x1", f"{prefix}y1"), Point(f"{prefix}x2", f"{prefix}y2")
        )


def squared_distance(p: Point, q: Point) -> str:
    return f"(pow({p.x} - {q.x}, 2) + pow({p.y} - {q.y}, 2))"


def distance(p: Point, q: Point) -> str:
    return f"sqrt{squared_distance(p, q)}"


def cross_product(s: Segment, p: Point) -> str:
    """Return the signed distance of ``p`` left of the segment's line, times the segment length."""
    (x1, y1), (x2, y2) = s
    return f"(({x2} - {x1}) * ({p.y} - {y1}) - ({y2} - {y1}) * ({p.x} - {x1}))"


def dot_product(s: Segment, p: Point) -> str:
    """Return the scalar projection of ``p`` onto the segment's line, times the segment length."""
    (x1, y1), (x2, y2) = s
    return f"(({x2} - {x1}) * ({p.x} - {x1}) + ({y2} - {y1}) * ({p.y} - {y1}))"


def angle_degrees(prev_point: Point, vertex: Point, next_point: Point) -> str:
    """Return the angle at ``vertex``, or null if either adjacent segment has zero length.

    180 degrees is a straight line and 0 is a full reversal.
    """
    segment = Segment(vertex, prev_point)
    is_defined = f"{squared_distance(vertex, prev_point)} > 0 AND {squared_distance(vertex, next_point)} > 0"
    return f"IF({is_defined}, degrees(atan2(abs{cross_product(segment, next_point)}, {dot_product(segment, next_point)})), NULL)"


def nearest_fraction(s: Segment, p: Point) -> str:
    """Return the position on the segment closest to ``p``, from 0 (start) to 1 (end)."""
    return f"least(1D, greatest(0D, try_divide({dot_product(s, p)}, {squared_distance(*s)})))"


def distance_at(s: Segment, fraction: str, p: Point) -> str:
    """Return the distance from ``p`` to the point at ``fraction`` along the segment."""
    (x1, y1), (x2, y2) = s
    offset = Point(f"({p.x} - {x1})", f"({p.y} - {y1})")
    return distance(
        offset, Point(f"{fraction} * ({x2} - {x1})", f"{fraction} * ({y2} - {y1})")
    )


def boxes_within(a: Segment, b: Segment, max_distance: float) -> str:
    """True if the bounding boxes are at most ``max_distance`` apart. Used as a cheap prefilter."""
    return " AND ".join(
        f"least({s.start[axis]}, {s.end[axis]}) - greatest({t.start[axis]}, {t.end[axis]})"
        f" <= {double(max_distance)}"
        for axis in (0, 1)
        for s, t in ((a, b), (b, a))
    )


def crosses(a: Segment, b: Segment) -> str:
    """True if each segment's endpoints lie strictly on opposite sides of the other's line."""
    return " AND ".join(
        f"{cross_product(s, t.start)} * {cross_product(s, t.end)} < 0"
        for s, t in ((a, b), (b, a))
    )


def segments_within(a: Segment, b: Segment, max_distance: float) -> str:
    """True if the segments are at most ``max_distance`` apart.

    Unless they cross, the minimum distance occurs at an endpoint. The predicate uses no square
    roots or division, so zero-length segments need no special handling.
    """
    max_distance_sq = double(max_distance * max_distance)
    endpoint_checks = [
        f"{squared_distance(p, q)} <= {max_distance_sq}" for p in a for q in b
    ]
    interior_checks = [
        f"pow({cross_product(s, p)}, 2) <= {max_distance_sq} * {squared_distance(*s)}"
        f" AND {dot_product(s, p)} > 0 AND {dot_product(Segment(s.end, s.start), p)} > 0"
        for s, t in ((a, b), (b, a))
        for p in t
    ]
    return f"({' OR '.join([*endpoint_checks, *interior_checks, crosses(a, b)])})"


def is_collinear(shorter: Segment, longer: Segment, tolerance: float) -> str:
    """True if ``shorter`` is no longer than ``longer`` and is within ``tolerance`` of its line."""
    offset = f"greatest(abs{cross_product(longer, shorter.start)}, abs{cross_product(longer, shorter.end)})"
    return (
        f"({squared_distance(*shorter)} <= {squared_distance(*longer)}"
        f" AND {offset} <= {double(tolerance)} * {distance(*longer)})"
    )

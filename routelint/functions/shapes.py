"""Row-level SQL expressions over the ``shape`` column.

A shape is an ordered array of vertices. A path is a run of vertices with the same ``path_no``, and
a segment joins two consecutive vertices of one path that both have finite coordinates. Spark's
higher-order array functions don't support codegen, so the common case takes a codegen-friendly
fast path where one exists.
"""

from __future__ import annotations

from routelint.functions.planar import Point, angle_degrees
from routelint.functions.values import all_finite


def is_segment(start: str, end: str) -> str:
    """True if two consecutive vertices are joined by a segment."""
    has_finite_coords = all_finite(*Point.of(start), *Point.of(end))
    return f"({start}.path_no <=> {end}.path_no AND {has_finite_coords})"


def corner_angle(prev_vertex: str, vertex: str, next_vertex: str) -> str:
    """Return the angle at ``vertex``, or null if the vertices don't form two segments."""
    angle = angle_degrees(
        Point.of(prev_vertex), Point.of(vertex), Point.of(next_vertex)
    )
    return f"IF({is_segment(prev_vertex, vertex)} AND {is_segment(vertex, next_vertex)}, {angle}, NULL)"


def vertex_positions(predicate: str) -> str:
    """Return the 1-based positions where ``predicate`` holds for vertex ``v`` at index ``i``."""
    return f"array_compact(transform(shape, (v, i) -> IF({predicate}, i + 1, NULL)))"


def any_segment(predicate: str = "true") -> str:
    """True if any segment, from ``shape[i - 1]`` to ``shape[i]``, satisfies the predicate."""
    condition = f"{is_segment('shape[i - 1]', 'shape[i]')} AND {predicate}"
    return f"IF(array_size(shape) > 1, exists(sequence(1, size(shape) - 1), i -> {condition}), false)"


def _measure_at(index: str) -> str:
    measure = f"get(shape.m, {index})"
    return f"IF({all_finite(measure)}, {measure}, NULL)"


def _extreme_measure(function_name: str) -> str:
    extreme = f"{function_name}(shape.m)"
    return f"IF({all_finite(extreme)}, {extreme}, {function_name}(filter(shape.m, m -> {all_finite('m')})))"


VERTEX_COUNT = "coalesce(array_size(shape.path_no), 0)"

FIRST_MEASURE = _measure_at("0")
LAST_MEASURE = _measure_at("array_size(shape.m) - 1")
LEAST_MEASURE = _extreme_measure("array_min")
GREATEST_MEASURE = _extreme_measure("array_max")

FINITE_VERTICES = f"filter(shape, v -> {all_finite('v.x', 'v.y')})"

HAS_SEGMENT = any_segment()
HAS_SEVERAL_PATHS = "array_size(array_distinct(shape.path_no)) > 1"

_PATH_STARTS = vertex_positions("i = 0 OR NOT get(shape, i - 1).path_no <=> v.path_no")
_PATH_ENDS = vertex_positions(
    "i = size(shape) - 1 OR NOT get(shape, i + 1).path_no <=> v.path_no"
)

# The 1-based positions of each path's first and last vertex.
PATHS = f"""
    CASE
        WHEN {HAS_SEVERAL_PATHS} THEN zip_with(
            {_PATH_STARTS}, {_PATH_ENDS}, (s, e) -> named_struct('first_no', s, 'last_no', e))
        WHEN array_size(shape) > 0 THEN array(named_struct('first_no', 1, 'last_no', size(shape)))
    END"""

# A finite distance implies finite coordinates, so the vertices need no separate check.
LENGTH = """
    coalesce(
        aggregate(
            zip_with(shape, slice(shape, 2, array_size(shape)),
                (p, q) -> IF(p.path_no <=> q.path_no, hypot(p.x - q.x, p.y - q.y), 0D)),
            0D, (total, step) -> IF(step < double('inf'), total + step, total)),
        0D)"""

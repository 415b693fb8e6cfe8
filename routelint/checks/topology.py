"""Topology checks: dangles, orphan routes, self-intersections and gaps at county borders.

``subjects`` are the routes to validate and ``network`` holds all routes to compare them against,
including the subjects, so validating part of the network gives no false positives at its boundary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routelint.config import DANGLE_M, SNAP_M
from routelint.functions.planar import (
    Point,
    Segment,
    crosses,
    distance_at,
    nearest_fraction,
)
from routelint.functions.shapes import HAS_SEGMENT, is_segment
from routelint.functions.values import is_n_digits, double, all_finite
from routelint.operators.grid import A, B, SegmentSet, join_candidates, join_near
from routelint.operators.joins import lookup_join
from routelint.operators.lines import junctions
from routelint.operators.nearest import nearest_candidates
from routelint.operators.segments import (
    COORDINATES,
    path_ends,
    point_segments,
    segments,
)
from routelint.sources.workspace import materialize

# Routes within this tolerance of the minimum distance are tied for nearest.
TIE_TOLERANCE_M = 1e-6


@dataclass(frozen=True)
class Network:
    """Routes with their segments and junctions, prepared for topology checks."""

    routes: DataFrame
    segments: SegmentSet
    junctions: DataFrame

    @classmethod
    def of(cls, routes: DataFrame, drawn: SegmentSet | None = None) -> Network:
        """Build a network. ``drawn`` optionally supplies precomputed segments with objectid."""
        segment_set = (
            drawn or SegmentSet.measure(segments(routes, "objectid"))
        ).carrying("objectid")
        return cls(routes, segment_set, junctions(segment_set))


def dangles(
    subjects: DataFrame, network: Network, reach: float = DANGLE_M
) -> DataFrame:
    """Rule T6: return path endpoints that are within ``reach`` of another route but touch none."""
    endpoint_cols = ("objectid", "vertex_no", "route_id")
    endpoints = SegmentSet.measure(
        materialize(
            point_segments(_find_unmatched_endpoints(subjects, network), *endpoint_cols)
        )
    )
    segment, point = Segment.of(), Point("x", "y")
    candidates = materialize(
        join_candidates(endpoints, network.segments, reach, "a.objectid <> b.objectid")
        .selectExpr(
            *(f"a.{name}" for name in endpoint_cols),
            "a.x1 AS x",
            "a.y1 AS y",
            "b.objectid AS other_objectid",
            *(f"b.{name}" for name in COORDINATES),
        )
        .selectExpr("*", f"{nearest_fraction(segment, point)} AS fraction")
        .groupBy(
            *endpoint_cols,
            "x",
            "y",
            expr(f"{distance_at(segment, 'fraction', point)} AS away"),
        )
        .agg(expr("min(other_objectid) AS other_objectid"))
    )
    dangling_endpoints = (
        candidates.groupBy("objectid", "vertex_no")
        .agg(expr("min(away) AS distance_m"))
        .where(f"distance_m > {double(SNAP_M)} AND distance_m <= {double(reach)}")
    )
    return (
        lookup_join(candidates, dangling_endpoints, ["objectid", "vertex_no"])
        .where(f"away <= distance_m + {double(TIE_TOLERANCE_M)}")
        .groupBy(*endpoint_cols, "x", "y", "distance_m")
        .agg(expr("min(other_objectid) AS nearest_objectid"))
    )


def _find_unmatched_endpoints(subjects: DataFrame, network: Network) -> DataFrame:
    """Return path endpoints, excluding the vast majority where another route's segment ends."""
    prev_vertex, vertex, next_vertex = (
        f"get(shape, vertex_no - {offset})" for offset in (2, 1, 0)
    )
    endpoints = materialize(
        path_ends(subjects, "objectid", "route_id", "shape")
        .withColumn(
            "is_drawn",
            expr(
                f"{is_segment(prev_vertex, vertex)} OR {is_segment(vertex, next_vertex)}"
            ),
        )
        .drop("shape")
    )
    shared_points = (
        endpoints.where("is_drawn")
        .select("x", "y", "objectid")
        .union(network.junctions.select("x", "y", "objectid"))
        .groupBy("x", "y")
        .agg(expr("min(objectid) < max(objectid) AS is_shared"))
        .where("is_shared")
    )
    return lookup_join(endpoints, shared_points, ["x", "y"], "anti")


def orphan_routes(
    subjects: DataFrame, network: Network, drawn: SegmentSet | None = None
) -> DataFrame:
    """Rule T7: return routes that have at least one segment but touch no other route.

    ``drawn`` optionally supplies the subjects' precomputed segments, including the output columns.
    """
    output_cols = ("objectid", "route_id", "roadway_type")
    if drawn:
        candidates = drawn.rows.select(*output_cols).distinct()
    else:
        candidates = subjects.where(HAS_SEGMENT).select(*output_cols)
        build_segment_set = (
            network.segments.subset
            if subjects is network.routes
            else SegmentSet.measure
        )
        drawn = build_segment_set(segments(subjects, "objectid"))
    connected_ids = network.junctions.select("objectid")
    probe_segments = drawn.subset(
        drawn.rows.join(connected_ids, "objectid", "anti")
    ).carrying("objectid")
    touching = join_near(
        probe_segments, network.segments, SNAP_M, "a.objectid <> b.objectid", "semi"
    )
    return candidates.join(
        touching.select("objectid").union(connected_ids).distinct(), "objectid", "anti"
    )


def find_self_intersections(routes: DataFrame) -> DataFrame:
    """Return self-intersecting routes with their number of crossing segment pairs."""
    # A route that is monotonic along either axis cannot cross itself.
    non_monotonic_routes = routes.where(
        " AND ".join(
            f"shape.{axis} <> sort_array(shape.{axis}, {ascending})"
            for axis in "xy"
            for ascending in ("true", "false")
        )
    )
    # Normalize endpoint order so that rounding does not depend on the digitized direction.
    is_ordered = "x1 < x2 OR x1 = x2 AND y1 < y2"
    swapped_cols = dict(zip(COORDINATES, ("x2", "y2", "x1", "y1")))
    normalized_segments = segments(
        non_monotonic_routes, "objectid", "vertex_no"
    ).withColumns(
        {
            name: expr(f"IF({is_ordered}, {name}, {other})")
            for name, other in swapped_cols.items()
        }
    )
    segment_set = SegmentSet.measure(normalized_segments, keys=["objectid"])
    crossing_counts = (
        join_candidates(
            segment_set,
            segment_set,
            0.0,
            f"a.vertex_no + 1 < b.vertex_no AND {crosses(A, B)}",
        )
        .groupBy("a.objectid")
        .agg(expr("count(DISTINCT a.vertex_no, b.vertex_no) AS crossing_count"))
    )
    return routes.select("objectid", "route_id").join(crossing_counts, "objectid")


def find_county_border_gaps(routes: DataFrame) -> DataFrame:
    """Return primary-side routes that do not end where their roadway starts in the next county."""
    first = Point.of("get(shape, 0)")
    last = Point.of("try_element_at(shape, -1)")
    mainline = routes.where(
        "roadway_type IN (1, 3) AND direction IN ('0', '1')"
        f" AND {is_n_digits('county_order', 2)} AND {all_finite(*first, *last)}"
    )
    join_keys = ["dot_id", "next_order"]
    order_expr = "try_cast(county_order AS INT)"
    end_points = mainline.selectExpr(
        "objectid",
        "dot_id",
        "county_order",
        f"{order_expr} + 1 AS next_order",
        f"{last.x} AS x",
        f"{last.y} AS y",
    )
    start_points = (
        mainline.selectExpr(
            "*", f"{order_expr} AS next_order", f"{first.x} AS x", f"{first.y} AS y"
        )
        .groupBy(*join_keys, "x", "y")
        .agg(expr("min(objectid) AS next_objectid"))
    )
    return (
        nearest_candidates(
            end_points,
            point_segments(start_points, *join_keys, "next_objectid"),
            join_keys,
        )
        .groupBy("objectid", "dot_id", "county_order")
        .agg(expr("min(struct(distance_m, next_objectid)) AS nearest"))
        .where(f"nearest.distance_m > {double(SNAP_M)}")
        .selectExpr(
            "* EXCEPT (nearest)", "nearest.next_objectid", "nearest.distance_m AS gap_m"
        )
    )

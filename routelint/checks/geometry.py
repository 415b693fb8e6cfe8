"""Rules V1 to V8: geometry errors within a single feature. None requires a shuffle.

The predicates are public so that a catalogue run can evaluate them all in one table scan. The
``find_*`` functions return the details of each violation in the features passed to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from routelint.config import MIN_ANGLE_DEGREES, MIN_LENGTH_M, SNAP_M
from routelint.functions.planar import Point, Segment, distance, dot_product
from routelint.functions.shapes import (
    HAS_SEVERAL_PATHS,
    LENGTH,
    PATHS,
    VERTEX_COUNT,
    any_segment,
    corner_angle,
    is_segment,
    vertex_positions,
)
from routelint.functions.values import double, all_finite
from routelint.operators.segments import paths, vertex_windows


def _is_closed(first: str, last: str) -> str:
    same_coordinates = f"{first}.x = {last}.x AND {first}.y = {last}.y"
    return f"{same_coordinates} AND {all_finite(*Point.of(first))}"


POINT_ERROR_REASON = f"""
    CASE
        WHEN x IS NULL OR y IS NULL THEN 'empty'
        WHEN NOT {all_finite("x", "y")} THEN 'bad_coordinate'
    END"""

LINE_ERROR_REASON = f"""
    CASE
        WHEN {VERTEX_COUNT} = 0 THEN 'empty'
        WHEN exists(shape, v -> NOT {all_finite("v.x", "v.y")}) THEN 'bad_coordinate'
        WHEN exists({PATHS}, p -> p.first_no = p.last_no) THEN 'short_path'
        WHEN NOT {any_segment("(shape[i].x <> shape[i - 1].x OR shape[i].y <> shape[i - 1].y)")}
            THEN 'zero_length'
    END"""

_CURVE_ENDS = vertex_positions(
    "v.seg_type <> 'line' AND i > 0 AND get(shape, i - 1).path_no <=> v.path_no"
)
_HAS_CURVE_SEG_TYPE = (
    "array_min(shape.seg_type) <> 'line' OR array_max(shape.seg_type) <> 'line'"
)
HAS_CURVE = f"IF({_HAS_CURVE_SEG_TYPE}, size({_CURVE_ENDS}) > 0, false)"

_IS_PATH_CLOSED = _is_closed("shape[p.first_no - 1]", "shape[p.last_no - 1]")
HAS_CLOSED_PATH = f"exists({PATHS}, p -> p.first_no < p.last_no AND {_IS_PATH_CLOSED})"

_FINITE_MEASURES = f"filter(shape.m, m -> {all_finite('m')})"
HAS_DECREASING_MEASURE = f"""
    IF(shape.m = sort_array(shape.m), false,
        {_FINITE_MEASURES} <> sort_array({_FINITE_MEASURES}))"""

_PREV_VERTEX_DISTANCE = distance(Point.of("before"), Point.of("vertex"))


def is_short(limit: float = MIN_LENGTH_M) -> str:
    """Build a predicate for non-empty shapes no longer than ``limit``.

    Short-circuits if any single segment exceeds the limit.
    """
    is_long_segment = (
        f"{distance(Point.of('shape[i - 1]'), Point.of('shape[i]'))} > {double(limit)}"
    )
    return f"IF({VERTEX_COUNT} = 0 OR {any_segment(is_long_segment)}, false, {LENGTH} <= {double(limit)})"


def is_duplicate_vertex(tolerance: float = SNAP_M) -> str:
    """Build a predicate for ``vertex_windows`` rows within ``tolerance`` of the previous vertex."""
    return f"{_PREV_VERTEX_DISTANCE} <= {double(tolerance)} AND {is_segment('before', 'vertex')}"


def is_cutback(min_angle: float = MIN_ANGLE_DEGREES) -> str:
    """Build a predicate for ``vertex_windows`` rows whose corner angle is below ``min_angle``."""
    is_below_min = f"{corner_angle('before', 'vertex', 'after')} < {double(min_angle)}"
    is_acute = f"{dot_product(Segment(Point.of('vertex'), Point.of('before')), Point.of('after'))} > 0"
    # Most corners are obtuse, and a dot product rules them out far faster than computing the angle.
    return f"{is_acute} AND {is_below_min}" if min_angle <= 90 else is_below_min


def invalid_geometries(features: DataFrame, table: str) -> DataFrame:
    """Rule V1: find points or lines that are empty, non-finite or degenerate, with the reason."""
    reason_expr = (
        LINE_ERROR_REASON if "shape" in features.columns else POINT_ERROR_REASON
    )
    evaluated = features.selectExpr(
        f"'{table}' AS origin_table", "objectid", f"{reason_expr} AS reason"
    )
    return evaluated.where("reason IS NOT NULL")


def find_multipart_lines(lines: DataFrame) -> DataFrame:
    """Rule V2: find lines with more than one path."""
    return lines.where(HAS_SEVERAL_PATHS).selectExpr(
        "objectid", f"size({PATHS}) AS path_count", f"{VERTEX_COUNT} AS vertex_count"
    )


def duplicate_vertices(
    lines: DataFrame, table: str, tolerance: float = SNAP_M
) -> DataFrame:
    """Rule V3: find vertices within ``tolerance`` of the previous vertex."""
    return (
        vertex_windows(lines, "objectid")
        .where(is_duplicate_vertex(tolerance))
        .selectExpr(
            f"'{table}' AS origin_table",
            "objectid",
            "vertex_no",
            "vertex.x",
            "vertex.y",
            f"{_PREV_VERTEX_DISTANCE} AS distance_m",
        )
    )


def find_curved_routes(routes: DataFrame) -> DataFrame:
    """Rule V4: find routes with arcs or other true curves."""
    curved = routes.where(HAS_CURVE).selectExpr("*", f"{_CURVE_ENDS} AS ends")
    return curved.selectExpr(
        "objectid",
        "route_id",
        "size(ends) AS curve_count",
        "ends[0] AS first_vertex_no",
    )


def closed_paths(routes: DataFrame) -> DataFrame:
    """Rule V5: find paths that end exactly where they start."""
    return (
        paths(routes, "objectid", "route_id")
        .where(f"first_no < last_no AND {_is_closed('first_vertex', 'last_vertex')}")
        .selectExpr(
            "objectid",
            "first_no AS first_vertex_no",
            "route_id",
            "last_no - first_no + 1 AS vertex_count",
        )
    )


def find_cutbacks(routes: DataFrame, min_angle: float = MIN_ANGLE_DEGREES) -> DataFrame:
    """Rule V6: find vertices whose adjacent segments form an angle below ``min_angle`` degrees."""
    return (
        vertex_windows(routes, "objectid", "route_id")
        .where(is_cutback(min_angle))
        .selectExpr("objectid", "vertex_no", "route_id", "vertex.x", "vertex.y")
    )


def short_routes(routes: DataFrame, limit: float = MIN_LENGTH_M) -> DataFrame:
    """Rule V7: find routes with a non-empty shape at most ``limit`` metres long."""
    return routes.where(is_short(limit)).selectExpr(
        "objectid", "route_id", f"{LENGTH} AS length_m"
    )


def find_decreasing_measures(routes: DataFrame) -> DataFrame:
    """Rule V8: find vertices whose measure is less than the previous finite measure."""
    finite_measures_expr = f"""
        filter(transform(shape.m, (m, i) -> named_struct('vertex_no', i + 1, 'm', m)),
            v -> {all_finite("v.m")})"""
    adjacent_pairs_expr = """
        zip_with(measured, slice(measured, 2, size(measured)),
            (p, q) -> named_struct('vertex_no', q.vertex_no, 'm', q.m, 'previous_m', p.m))"""
    return (
        routes.where(HAS_DECREASING_MEASURE)
        .selectExpr("objectid", "route_id", f"{finite_measures_expr} AS measured")
        .selectExpr("objectid", "route_id", f"inline({adjacent_pairs_expr})")
        .where("m < previous_m")
        .select("objectid", "vertex_no", "route_id", "m", "previous_m")
    )

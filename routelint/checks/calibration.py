"""Validate calibration points against routes with the same route_id. Both must be active."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routelint.config import MAX_DRIFT_M, METRES_PER_MILE, SNAP_M
from routelint.functions.values import double, all_finite
from routelint.operators.nearest import nearest_candidates
from routelint.operators.segments import segments


def find_points_off_route(points: DataFrame, routes: DataFrame) -> DataFrame:
    """Rule T5: find points not on any matching route. ``distance_m`` is null if none matches."""
    return find_points_off_segments(points, segments(routes, "route_id"))


def find_points_off_segments(points: DataFrame, drawn: DataFrame) -> DataFrame:
    """Evaluate rule T5 against ``drawn``, the precomputed route segments with their route_id."""
    points = points.where(all_finite("x", "y")).select("objectid", "route_id", "x", "y")
    distances = (
        nearest_candidates(points, drawn, ["route_id"])
        .groupBy("objectid")
        .agg(expr("min(distance_m) AS distance_m"))
    )
    return (
        points.join(distances, "objectid", "left")
        .where(f"distance_m IS NULL OR distance_m > {double(SNAP_M)}")
        .select("objectid", "route_id", "distance_m")
    )


def find_measure_drift(
    points: DataFrame, routes: DataFrame, max_drift_m: float = MAX_DRIFT_M
) -> DataFrame:
    """Find on-route points whose measure differs from the route's by over ``max_drift_m`` metres."""
    points = points.where(all_finite("x", "y", "measure")).drop("from_date", "to_date")
    measured_segments = segments(
        routes, "route_id", "before.m AS m1", "vertex.m AS m2"
    ).where(f"{all_finite('m1', 'm2')} AND (x1 <> x2 OR y1 <> y2)")
    drift_expr = (
        f"min(abs(m1 + fraction * (m2 - m1) - measure)) * {double(METRES_PER_MILE)}"
    )
    return (
        nearest_candidates(points, measured_segments, ["route_id"], also_within=SNAP_M)
        .where(f"distance_m <= {double(SNAP_M)}")
        .groupBy("objectid", "route_id", "measure")
        .agg(expr(f"{drift_expr} AS drift_m"))
        .where(f"drift_m > {double(max_drift_m)}")
    )

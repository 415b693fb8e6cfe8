"""Queries on the geometry and measures of individual features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from routelint.checks import geometry, ranges, topology
from routelint.config import AS_OF
from routelint.functions.shapes import (
    GREATEST_MEASURE,
    LEAST_MEASURE,
    LENGTH,
    VERTEX_COUNT,
)
from routelint.reports.shapes import simplify_dense
from routelint.sources.outputs import SnapshotTable
from routelint.sources.tables import read_active, read_table
from routelint.sources.workspace import resolve_output_folder


def active_route_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the routes active at ``as_of`` and return their lengths and measure ranges."""
    extract_table = SnapshotTable(
        spark, f"{resolve_output_folder(spark, output_dir, 'extract')}/active_routes"
    )
    return extract_table.replace(
        read_active(spark, data_dir, "milepoint", as_of)
    ).selectExpr(
        "objectid",
        "route_id",
        "dot_id",
        "county_order",
        "direction",
        f"{VERTEX_COUNT} AS vertex_count",
        f"{LENGTH} AS length_m",
        f"{LEAST_MEASURE} AS min_m",
        f"{GREATEST_MEASURE} AS max_m",
    )


def route_measure_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes with a nonzero start measure, reversed or missing end measures, or too many vertices."""
    return ranges.route_measure_violations(read_table(spark, data_dir, "milepoint"))


def calibration_measure_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calibration points whose measure is missing or outside 0 to 100 miles."""
    return ranges.calibration_measure_violations(
        read_table(spark, data_dir, "calibration_point")
    )


def invalid_geometries(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find points, centerlines and active routes with empty, non-numeric or degenerate geometry."""
    routes = read_active(spark, data_dir, "milepoint", as_of)
    invalid_features = geometry.invalid_geometries(routes, "milepoint")
    for table in ("centerline", "calibration_point"):
        features = read_table(spark, data_dir, table)
        invalid_features = invalid_features.union(
            geometry.invalid_geometries(features, table)
        )
    return invalid_features


def multipart_centerlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find centerlines that consist of more than one path."""
    return geometry.find_multipart_lines(read_table(spark, data_dir, "centerline"))


def duplicate_vertices(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find vertices of centerlines and active routes within 1.1 mm of the previous vertex."""
    routes = read_active(spark, data_dir, "milepoint", as_of)
    centerlines = read_table(spark, data_dir, "centerline")
    return geometry.duplicate_vertices(routes, "milepoint").union(
        geometry.duplicate_vertices(centerlines, "centerline")
    )


def non_linear_segments(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find active routes that contain arcs or other true curves."""
    return geometry.find_curved_routes(read_active(spark, data_dir, "milepoint", as_of))


def closed_paths(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find paths of active routes that form a closed loop."""
    return geometry.closed_paths(read_active(spark, data_dir, "milepoint", as_of))


def cutbacks(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find vertices where an active route's segments meet at an angle below 30 degrees."""
    return geometry.find_cutbacks(read_active(spark, data_dir, "milepoint", as_of))


def short_routes(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find active routes that are at most 0.001 miles long."""
    return geometry.short_routes(read_active(spark, data_dir, "milepoint", as_of))


def non_monotonic_measures(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find vertices where an active route's measure decreases."""
    return geometry.find_decreasing_measures(
        read_active(spark, data_dir, "milepoint", as_of)
    )


def self_crossing_routes(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find self-intersecting active routes and count their intersections."""
    return topology.find_self_intersections(
        read_active(spark, data_dir, "milepoint", as_of)
    )


def simplify_dense_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance_m: float = 1.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Write simplified shapes for routes with too many vertices and return the retained vertices."""
    proposals_table = SnapshotTable(
        spark, f"{resolve_output_folder(spark, output_dir, 'simplify')}/proposals"
    )
    simplified_routes = simplify_dense(
        read_table(spark, data_dir, "milepoint"), tolerance_m
    )
    return proposals_table.replace(simplified_routes).drop("shape")

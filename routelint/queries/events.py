"""Queries on inventory events: attribute values on route measure ranges, in eight layers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from routelint.checks import events as event_checks
from routelint.config import AS_OF
from routelint.functions.values import is_active_as_of
from routelint.operators.measures import extract_event_shapes, locate_measures
from routelint.reports import events as event_reports
from routelint.sources.tables import read_active, read_table


def event_orphans(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find events that do not reference a route eligible for their layer."""
    return event_checks.orphan_events(*_read_events_and_routes(spark, data_dir), as_of)


def event_invalid_measures(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find events whose measures are missing, reversed or outside their route's measure range."""
    return event_checks.invalid_measures(
        *_read_events_and_routes(spark, data_dir), as_of
    )


def event_overlaps(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find events that overlap an earlier event of the same layer on the same route."""
    return event_checks.find_overlapping_events(
        *_read_events_and_routes(spark, data_dir), as_of
    )


def event_gaps(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find gaps in each layer's coverage, including uncovered route ends and entire routes."""
    return event_checks.find_event_gaps(
        *_read_events_and_routes(spark, data_dir), as_of
    )


def event_coverage(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the route miles covered by events, and covered more than once, per county and layer."""
    events, routes = _read_events_and_routes(spark, data_dir)
    layers = events.select("layer").distinct()
    return event_reports.compute_coverage(
        events.where(is_active_as_of(as_of)),
        routes.where(is_active_as_of(as_of)),
        layers,
    )


def event_overlay(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Split routes into intervals with a constant class, municipality and jurisdiction pair."""
    events = read_active(spark, data_dir, "route_event", as_of)
    return event_reports.overlay_administrative_layers(events)


def event_dissolve(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge adjacent, overlapping and duplicate active events that have the same value."""
    return event_reports.dissolve(read_active(spark, data_dir, "route_event", as_of))


def event_locations(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the start and end coordinates of each active event on an active route."""
    events, routes = (
        df.where(is_active_as_of(as_of))
        for df in _read_events_and_routes(spark, data_dir)
    )
    return locate_measures(events, routes).select(
        "layer", "objectid", "route_objectid", "from_x", "from_y", "to_x", "to_y"
    )


def event_shapes(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Extract each active event's geometry from its active route as a measured polyline."""
    events, routes = (
        df.where(is_active_as_of(as_of))
        for df in _read_events_and_routes(spark, data_dir)
    )
    vertex_count_expr = "coalesce(array_size(shape), 0) AS vertex_count"
    return extract_event_shapes(events, routes).selectExpr(
        "layer", "objectid", "route_objectid", vertex_count_expr, "shape"
    )


def approx_heavy_event_routes(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find routes with at least ``share`` of a layer's events, which can indicate a runaway load."""
    return event_reports.find_heavy_hitter_routes(
        read_table(spark, data_dir, "route_event"), share
    )


def _read_events_and_routes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "route_event"), read_table(
        spark, data_dir, "milepoint"
    )

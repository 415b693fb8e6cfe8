"""Inventory event reports: dissolve, overlay, and aggregations by county or route.

Callers are responsible for filtering the input, usually to active rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routelint.checks.events import HAS_EXTENT
from routelint.config import ADMINISTRATIVE_LAYERS, MEASURE_TOLERANCE_MILES
from routelint.functions.shapes import GREATEST_MEASURE, LEAST_MEASURE
from routelint.functions.values import double
from routelint.operators.joins import (
    lookup_join,
    cross_join_dimensions,
    materialize_with_join_hint,
)
from routelint.operators.ordered import OrderedGroups, label_runs
from routelint.operators.overlay import overlay

_SORT_COLUMNS = ("from_measure", "to_measure", "objectid")
_HAS_ROUTE_AND_EXTENT = f"route_id IS NOT NULL AND {HAS_EXTENT}"


def dissolve(
    events: DataFrame, tolerance: float = MEASURE_TOLERANCE_MILES
) -> DataFrame:
    """Merge adjacent or overlapping events that have the same route, layer and value."""
    group_keys = ("route_id", "layer", "event_value")
    groups = OrderedGroups.of(
        events.where(_HAS_ROUTE_AND_EXTENT).select(*group_keys, *_SORT_COLUMNS),
        group_keys,
        _SORT_COLUMNS,
    )
    return (
        label_runs(groups, "from_measure", "to_measure", double(tolerance))
        .groupBy(*group_keys, "run_start")
        .agg(
            expr("min(objectid) AS first_objectid"),
            expr("max(to_measure) AS to_measure"),
            expr("count(*) AS event_count"),
        )
        .selectExpr(
            "layer",
            "first_objectid",
            "route_id",
            "event_value",
            "run_start AS from_measure",
            "to_measure",
            "event_count",
        )
    )


def overlay_administrative_layers(events: DataFrame) -> DataFrame:
    """Split routes into intervals with a constant class, municipality and jurisdiction pair."""
    intervals = events.where(
        f"layer IN {ADMINISTRATIVE_LAYERS} AND {_HAS_ROUTE_AND_EXTENT}"
    ).selectExpr(
        "route_id AS key",
        f"int(array_position(array{ADMINISTRATIVE_LAYERS}, layer) - 1) AS layer_no",
        "from_measure AS low",
        "to_measure AS high",
        "objectid AS priority",
        "event_value AS value",
    )
    overlaid_intervals = overlay(intervals, ADMINISTRATIVE_LAYERS)
    return overlaid_intervals.toDF(
        "route_id", "from_measure", "to_measure", *ADMINISTRATIVE_LAYERS
    )


def compute_coverage(
    events: DataFrame, routes: DataFrame, layers: DataFrame
) -> DataFrame:
    """Compute route miles per county and layer: total, covered, and covered more than once."""
    route_ranges = materialize_with_join_hint(
        routes.where("route_id IS NOT NULL")
        .selectExpr("*", f"{LEAST_MEASURE} AS low", f"{GREATEST_MEASURE} AS high")
        .groupBy("route_id")
        .agg(
            expr("min_by(county, objectid) AS county"),
            expr("min(low) AS min_m"),
            expr("max(high) AS max_m"),
        )
        .where("min_m IS NOT NULL")
    )
    group_keys = ("route_id", "layer")
    # `once` and `twice` are the highest measures that preceding events cover at least once and
    # at least twice. Each event contributes only the length beyond them.
    overlap_end_expr = "IF(once IS NULL, from_measure, least(to_measure, once))"
    running_coverage = (
        OrderedGroups.of(
            events.where(_HAS_ROUTE_AND_EXTENT).select(*group_keys, *_SORT_COLUMNS),
            group_keys,
            _SORT_COLUMNS,
        )
        .preceding(once=("max", "to_measure"))
        .preceding(twice=("max", overlap_end_expr))
    )

    def added_miles_expr(start: str, end: str) -> str:
        return f"sum(greatest(least({end}, max_m) - greatest(from_measure, {start}, min_m), 0D))"

    coverage = (
        lookup_join(running_coverage.rows, route_ranges, ["route_id"])
        .groupBy("county", "layer")
        .agg(
            expr(f"{added_miles_expr('once', 'to_measure')} AS covered"),
            expr(f"{added_miles_expr('twice', overlap_end_expr)} AS doubled"),
        )
    )
    county_miles = route_ranges.groupBy("county").agg(
        expr("sum(max_m - min_m) AS route_miles")
    )
    county_layers = cross_join_dimensions(county_miles, layers)
    # The sums accumulate different rounding errors, so clamp each one to its upper bound.
    return lookup_join(
        county_layers, coverage, ["county", "layer"], "left", match_nulls=True
    ).selectExpr(
        "county",
        "layer",
        "route_miles",
        "least(coalesce(covered, 0D), route_miles) AS covered_miles",
        "least(coalesce(doubled, 0D), covered, route_miles) AS doubled_miles",
    )


def find_heavy_hitter_routes(events: DataFrame, min_share: float) -> DataFrame:
    """Find routes with at least ``min_share`` of a layer's events, using exact counts."""
    events_with_route = events.where("route_id IS NOT NULL")
    layer_counts = events_with_route.groupBy("layer").agg(
        expr("count(*) AS layer_events")
    )
    route_counts = events_with_route.groupBy("layer", "route_id").agg(
        expr("count(*) AS event_estimate")
    )
    return (
        lookup_join(route_counts, layer_counts, ["layer"])
        .where(f"event_estimate / layer_events >= {double(min_share)}")
        .select("layer", "route_id", "layer_events", "event_estimate")
    )

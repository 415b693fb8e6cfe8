"""Find the events that each edit version would orphan or leave outside their route's measure range.

The full network is never built for any version. A route_id has two endpoints per side of the road,
and a version can only invalidate events by removing an endpoint or moving it inward. Those
endpoints are derived from the edits alone and joined only to the events that extend past them, so
the cost scales with input and output size even when many versions change a route_id that has many
features or events.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routelint.checks.events import (
    EVENT_SIDE,
    ROUTE_SIDES,
    MaterializedRanges,
    filter_valid_events,
)
from routelint.config import MEASURE_TOLERANCE_MILES
from routelint.editing.versions import is_active_edit, get_latest_edits
from routelint.functions.shapes import GREATEST_MEASURE, LEAST_MEASURE
from routelint.functions.values import is_active_as_of, double, labels_where
from routelint.operators.joins import lookup_join, materialize_with_join_hint
from routelint.operators.ordered import join_exceeded_limits, with_rank
from routelint.sources.workspace import materialize

_ENDPOINT_KEYS = ("route_id", "side", "is_start")
_VERSION_ENDPOINT_KEYS = ("version_name", *_ENDPOINT_KEYS)
_EVENT_COLUMNS = ("layer", "objectid", "route_id", "from_measure", "to_measure")
_EXTENT_EXPRS = (
    "objectid",
    "direction",
    f"{LEAST_MEASURE} AS min_m",
    f"{GREATEST_MEASURE} AS max_m",
)

# Sentinels: the inset of an unmeasured feature, and the limit of an endpoint with no features left.
_UNMEASURED_LIMIT = "double('inf')"
_MISSING_ROUTE_LIMIT = "double('-inf')"


def find_invalidated_events(
    events: DataFrame, routes: DataFrame, edits: DataFrame, as_of: datetime
) -> DataFrame:
    """Return, per version, events that pass rules E1 and E2 on the base but not in that version.

    ``reason`` is 'orphan' if no eligible route remains, and otherwise 'outside'.
    """
    limits = materialize(_find_shortened_endpoints(routes, edits, as_of))
    shortened_routes = lookup_join(
        routes,
        materialize_with_join_hint(limits.select("route_id").distinct()),
        ["route_id"],
        "semi",
    )
    event_endpoints = filter_valid_events(
        events, MaterializedRanges.of(shortened_routes, as_of), as_of
    ).selectExpr(
        *_EVENT_COLUMNS,
        f"{EVENT_SIDE} AS side",
        "stack(2, true, -from_measure, false, to_measure) AS (is_start, reach)",
    )
    candidate_pairs = join_exceeded_limits(
        materialize(event_endpoints),
        ("reach", "objectid"),
        limits,
        ("limit", "version_name"),
        _ENDPOINT_KEYS,
    )
    return (
        candidate_pairs.where(f"reach - limit > {double(MEASURE_TOLERANCE_MILES)}")
        .selectExpr(
            "version_name",
            *_EVENT_COLUMNS,
            f"IF(limit = {_MISSING_ROUTE_LIMIT}, 'orphan', 'outside') AS reason",
        )
        .distinct()
    )


def _find_shortened_endpoints(
    routes: DataFrame, edits: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the endpoints each version removes or moves inward, with the new outer ``limit``."""
    active_route_id = f"IF({is_active_edit(as_of)}, route_id, NULL) AS route_id"
    extents = edits.selectExpr(
        "version_name", "edit_id", active_route_id, *_EXTENT_EXPRS
    )
    latest_edits = materialize(get_latest_edits(extents, "version_name", "objectid"))
    base_endpoints = _rank_base_endpoints(
        routes.where(is_active_as_of(as_of)), latest_edits
    )
    added = _explode_endpoints(latest_edits, "version_name")
    removed = lookup_join(
        latest_edits.select("version_name", "objectid"), base_endpoints, ["objectid"]
    )
    affected_keys = (
        added.select(*_VERSION_ENDPOINT_KEYS)
        .union(removed.select(*_VERSION_ENDPOINT_KEYS))
        .distinct()
    )
    # A version's outermost unchanged feature ranks either first or directly after a removed one.
    unchanged_ranks = (
        affected_keys.selectExpr("*", "0L AS rank")
        .union(removed.selectExpr(*_VERSION_ENDPOINT_KEYS, "rank + 1"))
        .join(removed, [*_VERSION_ENDPOINT_KEYS, "rank"], "anti")
    )
    version_endpoints = (
        affected_keys.selectExpr("*", "double(NULL) AS inset")
        .union(added.select(*_VERSION_ENDPOINT_KEYS, "inset"))
        .union(
            lookup_join(
                unchanged_ranks, base_endpoints, [*_ENDPOINT_KEYS, "rank"]
            ).select(*_VERSION_ENDPOINT_KEYS, "inset")
        )
        .groupBy(*_VERSION_ENDPOINT_KEYS)
        .agg(expr("min(inset) AS inset"))
    )
    base_limits = base_endpoints.where("rank = 0").selectExpr(
        *_ENDPOINT_KEYS, f"{_measure_limit_expr('inset')} AS base_limit"
    )
    return (
        lookup_join(version_endpoints, base_limits, _ENDPOINT_KEYS)
        .where(f"{_measure_limit_expr('inset')} < base_limit")
        .selectExpr(*_VERSION_ENDPOINT_KEYS, f"{_measure_limit_expr('inset')} AS limit")
    )


def _rank_base_endpoints(routes: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Rank the base feature endpoints of each edited route_id, outermost first."""
    replaced_routes = routes.join(latest_edits, "objectid", "semi")
    route_ids = materialize_with_join_hint(
        replaced_routes.select("route_id")
        .union(latest_edits.select("route_id"))
        .distinct()
    )
    features = lookup_join(routes, route_ids, ["route_id"], "semi").selectExpr(
        "route_id", *_EXTENT_EXPRS
    )
    endpoints = materialize(_explode_endpoints(features, "objectid"))
    return materialize(with_rank(endpoints, _ENDPOINT_KEYS, ("inset", "objectid")))


def _explode_endpoints(features: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode features into two endpoints per side served; ``inset`` increases inward at both."""
    return (
        features.where("route_id IS NOT NULL")
        .selectExpr("*", f"explode({labels_where(ROUTE_SIDES)}) AS side")
        .selectExpr("*", "stack(2, true, min_m, false, -max_m) AS (is_start, inset)")
        .selectExpr(
            *keep_cols,
            *_ENDPOINT_KEYS,
            f"coalesce(inset, {_UNMEASURED_LIMIT}) AS inset",
        )
    )


def _measure_limit_expr(inset: str) -> str:
    """Return SQL for the outer limit on events: inf if the route is unmeasured, -inf if missing."""
    return f"coalesce(IF({inset} = {_UNMEASURED_LIMIT}, {inset}, -{inset}), {_MISSING_ROUTE_LIMIT})"

"""Rules E1 to E4: orphan events, invalid measures, overlaps and coverage gaps.

All functions take unfiltered tables because event and route eligibility varies by layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from routelint.config import EVENT_LAYERS, MEASURE_TOLERANCE_MILES
from routelint.functions.shapes import GREATEST_MEASURE, LEAST_MEASURE
from routelint.functions.values import is_active_as_of, double, all_finite, labels_where
from routelint.operators.joins import salted_lookup_join
from routelint.operators.ordered import OrderedGroups
from routelint.sources.small import literal_array
from routelint.sources.workspace import materialize, materialize_and_count

EVENT_RULE_IDS = frozenset({"E1", "E2", "E3", "E4"})

# Route direction codes for each side of a road.
SIDE_DIRECTIONS = {"primary": ("0", "1"), "reverse": ("0", "2")}

# Layers checked against one side only. The lane layers look swapped, but that is how the
# catalogues define them.
SIDE_LAYERS = {"primary": ("lanes_r", "width_p"), "reverse": ("lanes_p", "width_r")}

# Route predicates for each side, and an expression for the side an event is checked against.
ROUTE_SIDES = {
    "any": "true",
    **{side: f"direction IN {codes}" for side, codes in SIDE_DIRECTIONS.items()},
}
EVENT_SIDE = f"""
    CASE {" ".join(f"WHEN layer IN {layers} THEN '{side}'" for side, layers in SIDE_LAYERS.items())}
    ELSE 'any' END"""

# Layers whose events are in scope whenever to_date is null, regardless of from_date.
OPEN_ENDED_LAYERS = ("width_p", "width_r")

HAS_EXTENT = (
    f"({all_finite('from_measure', 'to_measure')} AND from_measure < to_measure)"
)

_TOLERANCE = double(MEASURE_TOLERANCE_MILES)
_GROUP_KEYS = ("route_id", "layer")
_SORT_KEYS = ("from_measure", "to_measure", "objectid")

_MEASURE_ERROR_REASON = f"""
    CASE
        WHEN NOT {all_finite("from_measure", "to_measure")} THEN 'missing'
        WHEN from_measure >= to_measure THEN 'not_increasing'
        WHEN min_m - from_measure > {_TOLERANCE} OR to_measure - max_m > {_TOLERANCE} THEN 'outside'
    END"""
_OVERLAPS = f"covered_to - from_measure > {_TOLERANCE}"

# The sweep sorts each route's events between an opening and a closing sentinel row.
_OPENING, _EVENT, _CLOSING = range(3)
_GAP_START = "greatest(covered_to, min_m)"
_GAP_END = "least(from_measure, max_m)"
_HAS_GAP_BEFORE = f"""
    (step = {_CLOSING} OR {HAS_EXTENT}) AND max_m IS NOT NULL
    AND {_GAP_END} - {_GAP_START} > {_TOLERANCE}"""


class MaterializedRanges(NamedTuple):
    """Materialized ``get_route_ranges`` output and its row count, for lookup joins from events."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, routes: DataFrame, as_of: datetime) -> MaterializedRanges:
        return cls(*materialize_and_count(get_route_ranges(routes, as_of)))


def is_event_in_scope(as_of: datetime) -> str:
    """Build a SQL predicate matching the events that the rules apply to."""
    return (
        f"(layer IN {OPEN_ENDED_LAYERS} AND to_date IS NULL"
        f" OR layer NOT IN {OPEN_ENDED_LAYERS} AND {is_active_as_of(as_of)})"
    )


def get_route_ranges(routes: DataFrame, as_of: datetime) -> DataFrame:
    """Return each active route_id's minimum objectid and measure range, overall and per side."""
    agg_exprs = [
        expr(f"{agg_func}(IF({is_on_side}, {column}, NULL)) AS {side}_{column}")
        for side, is_on_side in ROUTE_SIDES.items()
        for agg_func, column in (
            ("min", "route_objectid"),
            ("min", "min_m"),
            ("max", "max_m"),
        )
    ]
    return (
        routes.where(f"{is_active_as_of(as_of)} AND route_id IS NOT NULL")
        .selectExpr(
            "route_id",
            "direction",
            "objectid AS route_objectid",
            f"{LEAST_MEASURE} AS min_m",
            f"{GREATEST_MEASURE} AS max_m",
        )
        .groupBy("route_id")
        .agg(*agg_exprs)
    )


def orphan_events(events: DataFrame, routes: DataFrame, as_of: datetime) -> DataFrame:
    """Rule E1: find events whose route_id matches no route eligible for their layer."""
    in_scope_events = events.where(is_event_in_scope(as_of)).select(
        *_GROUP_KEYS, "objectid"
    )
    return (
        _with_range(in_scope_events, _materialize_route_ids(routes, as_of))
        .where("route_objectid IS NULL")
        .select("layer", "objectid", "route_id")
    )


def invalid_measures(
    events: DataFrame, routes: DataFrame, as_of: datetime
) -> DataFrame:
    """Rule E2: find events on an eligible route that have invalid measures, with the reason."""
    in_scope_events = events.where(is_event_in_scope(as_of)).select(
        *_GROUP_KEYS, *_SORT_KEYS
    )
    return (
        _with_range(in_scope_events, MaterializedRanges.of(routes, as_of))
        .where("route_objectid IS NOT NULL")
        .selectExpr(
            "layer", "objectid", "route_id", f"{_MEASURE_ERROR_REASON} AS reason"
        )
        .where("reason IS NOT NULL")
    )


def with_rejection_reason(
    events: DataFrame, ranges: MaterializedRanges, as_of: datetime
) -> DataFrame:
    """Add ``reason``: 'orphan' (rule E1), a measure error (rule E2), or null for other events."""
    reason_expr = f"IF(route_objectid IS NULL, 'orphan', {_MEASURE_ERROR_REASON})"
    return _with_range(events, ranges).selectExpr(
        *events.columns,
        f"IF({is_event_in_scope(as_of)}, {reason_expr}, NULL) AS reason",
    )


def filter_valid_events(
    events: DataFrame, ranges: MaterializedRanges, as_of: datetime
) -> DataFrame:
    """Return the in-scope events that pass rules E1 and E2 against ``ranges``."""
    return (
        _with_range(events.where(is_event_in_scope(as_of)), ranges, "inner")
        .where(f"route_objectid IS NOT NULL AND {_MEASURE_ERROR_REASON} IS NULL")
        .select(*events.columns)
    )


def find_overlapping_events(
    events: DataFrame, routes: DataFrame, as_of: datetime
) -> DataFrame:
    """Rule E3: find events that overlap a preceding event on the same route and layer."""
    candidates = events.where(
        f"{is_event_in_scope(as_of)} AND {HAS_EXTENT} AND route_id IS NOT NULL"
    )
    groups = OrderedGroups.of(
        candidates.select(*_GROUP_KEYS, *_SORT_KEYS), _GROUP_KEYS, _SORT_KEYS
    )
    overlapping = groups.preceding(covered_to=("max", "to_measure")).rows.where(
        _OVERLAPS
    )
    return (
        _with_range(materialize(overlapping), _materialize_route_ids(routes, as_of))
        .where("route_objectid IS NOT NULL")
        .select(
            "layer", "objectid", "route_id", "from_measure", "to_measure", "covered_to"
        )
    )


def find_event_gaps(events: DataFrame, routes: DataFrame, as_of: datetime) -> DataFrame:
    """Rule E4: find each layer's coverage gaps, numbered along each route."""
    gaps = _sweep_events(events, routes, as_of, EVENT_LAYERS).where(_HAS_GAP_BEFORE)
    return gaps.preceding(gaps_before=("sum", "1")).rows.selectExpr(
        "layer",
        "route_id",
        "int(coalesce(gaps_before, 0) + 1) AS gap_no",
        f"{_GAP_START} AS from_measure",
        f"{_GAP_END} AS to_measure",
        "route_objectid AS objectid",
    )


def find_event_violations(
    events: DataFrame, routes: DataFrame, as_of: datetime, layers: Sequence[str]
) -> DataFrame:
    """Return E1 to E4 violations with each flagged event's measures, shuffling the events once.

    Gaps are reported once per route and layer, using the route's objectid.
    """
    has_route = "route_objectid IS NOT NULL"
    rules = {
        "E1": f"NOT {has_route}",
        "E2": f"{has_route} AND step = {_EVENT} AND {_MEASURE_ERROR_REASON} IS NOT NULL",
        "E3": f"{has_route} AND {HAS_EXTENT} AND {_OVERLAPS}",
        "E4": f"{_HAS_GAP_BEFORE} AND layer IN {EVENT_LAYERS}",
    }
    violations = materialize(
        _sweep_events(events, routes, as_of, layers)
        .rows.selectExpr("*", f"explode({labels_where(rules)}) AS rule_id")
        .selectExpr(
            "rule_id",
            "layer AS origin_table",
            "IF(rule_id = 'E4', route_objectid, objectid) AS orig_objectid",
            "route_id",
            *(
                f"IF(rule_id = 'E4', NULL, {column}) AS {column}"
                for column in _SORT_KEYS[:2]
            ),
        )
    )
    return violations.where("rule_id <> 'E4'").union(
        violations.where("rule_id = 'E4'").distinct()
    )


def _materialize_route_ids(routes: DataFrame, as_of: datetime) -> MaterializedRanges:
    """Materialize ``get_route_ranges`` with null measures to avoid reading the shape column."""
    ranges = get_route_ranges(routes, as_of)
    null_measures = {
        name: expr("double(NULL)") for name in ranges.columns if name.endswith("_m")
    }
    return MaterializedRanges(*materialize_and_count(ranges.withColumns(null_measures)))


def _with_range(
    events: DataFrame, ranges: MaterializedRanges, how: str = "left"
) -> DataFrame:
    joined = salted_lookup_join(events, ranges.rows, ranges.size, "route_id", how)
    return joined.selectExpr(*events.columns, *_layer_range_exprs())


def _layer_range_exprs() -> list[str]:
    """Build expressions that select the ``get_route_ranges`` columns for each row's layer."""

    def build_case_expr(column: str) -> str:
        branches = (
            f"WHEN layer IN {layers} THEN {side}_{column}"
            for side, layers in SIDE_LAYERS.items()
        )
        return f"CASE {' '.join(branches)} ELSE any_{column} END AS {column}"

    return [build_case_expr(column) for column in ("route_objectid", "min_m", "max_m")]


def _sweep_events(
    events: DataFrame, routes: DataFrame, as_of: datetime, layers: Sequence[str]
) -> OrderedGroups:
    """Sort each route's events, adding the route's range and the maximum preceding end measure.

    Routes are unioned with the events as sentinel rows to avoid a join.
    """
    in_scope_events = (
        events.where(is_event_in_scope(as_of))
        .where(col("layer").isin(*layers))
        .selectExpr(*_GROUP_KEYS, *_SORT_KEYS, f"{_EVENT} AS step")
    )
    sentinels = (
        materialize(get_route_ranges(routes, as_of))
        .withColumn("layer", explode(literal_array(layers, "STRING")))
        .selectExpr(*_GROUP_KEYS, *_layer_range_exprs())
        .where("route_objectid IS NOT NULL")
        .selectExpr(
            *_GROUP_KEYS,
            f"stack(2, min_m, max_m, route_objectid, {_OPENING}, NULL, NULL, NULL, {_CLOSING})",
        )
    )
    groups = OrderedGroups.of(
        in_scope_events.union(sentinels),
        _GROUP_KEYS,
        ("step", *_SORT_KEYS),
        bulk=in_scope_events,
    )
    return groups.preceding(
        route_objectid=("max", f"IF(step = {_OPENING}, objectid, NULL)"),
        min_m=("max", f"IF(step = {_OPENING}, from_measure, NULL)"),
        max_m=("max", f"IF(step = {_OPENING}, to_measure, NULL)"),
        covered_to=("max", f"IF(step = {_EVENT} AND {HAS_EXTENT}, to_measure, NULL)"),
    ).where(f"step <> {_OPENING}")

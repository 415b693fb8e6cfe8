"""Run a catalogue of checks over the network's full extent or around edited routes.

A catalogue is a set of check_rule rows, each pairing a rule with a table or event layer. Rules
that can share computation are grouped into a family, and families run concurrently. User-defined
checks form one additional family.
"""

from __future__ import annotations

import logging
import re
import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, lit

from routelint.checks.calibration import find_points_off_segments
from routelint.checks.domains import find_domain_violations
from routelint.checks.events import EVENT_RULE_IDS, find_event_violations
from routelint.checks.features import get_feature_rule_ids, find_feature_violations
from routelint.checks.overlaps import (
    CONTAINS,
    LOCAL_ROAD,
    OVERLAPS,
    find_related_lines,
    find_routes_without_centerline,
    materialize_segments,
)
from routelint.checks.topology import Network, dangles, orphan_routes
from routelint.config import DANGLE_M
from routelint.editing.areas import build_validation_scope
from routelint.functions.shapes import FINITE_VERTICES
from routelint.functions.values import is_active_as_of, double, all_finite
from routelint.operators.grid import SegmentSet
from routelint.operators.sieve import BloomFilter
from routelint.plans import custom
from routelint.session import run_concurrently
from routelint.sources.schemas import FEATURE_TABLES
from routelint.sources.small import empty_table, literal_table
from routelint.sources.tables import Tables
from routelint.sources.workspace import materialize

log = logging.getLogger(__name__)

# Upper bound on any rule's search distance from a feature.
_MAX_SEARCH_RADIUS_M = DANGLE_M + 1

_BUILT_IN_RULE = re.compile("[BV][1-9]|T[1-8]|E[1-4]")

_FLAG_SCHEMA = (
    "rule_id STRING, origin_table STRING, orig_objectid BIGINT, route_id STRING"
)


@dataclass(frozen=True)
class Checks:
    """The checks for one run. Invalid checks are logged, and reported in ``report_dir`` if set."""

    built_in: Sequence[Row]
    user_written: Sequence[Row]
    report_dir: str | None = None


def load_catalogue(tables: Tables, name: str) -> list[Row]:
    """Return a catalogue's checks in ascending check_id order."""
    rules = tables["check_rule"]
    checks = rules.where(rules.catalog_name == name).collect()
    if not checks:
        log.warning("catalogue %s has no checks", name)
    return sorted(checks, key=lambda check: check.check_id)


def load_checks(
    tables: Tables,
    catalogue: str,
    user_catalogues: Sequence[str],
    report_dir: str | None = None,
) -> Checks:
    """Load ``catalogue``, which may mix built-in and user-defined checks, and ``user_catalogues``.

    In a user catalogue, rule_id is only a label, even if it matches a built-in rule's ID.
    """
    built_in, user_written = [], []
    for name in dict.fromkeys([catalogue, *user_catalogues]):
        for check in load_catalogue(tables, name):
            is_built_in = name not in user_catalogues and _BUILT_IN_RULE.fullmatch(
                check.rule_id
            )
            (built_in if is_built_in else user_written).append(check)
    return Checks(built_in, user_written, report_dir)


def check_full_extent(tables: Tables, checks: Checks, as_of: datetime) -> DataFrame:
    """Run checks on all features except centerlines and points outside the routes' bounding box."""
    findings, outside_extent = run_concurrently(
        tables.spark,
        [
            lambda: _evaluate_checks(_Scope(tables, tables, as_of), checks),
            lambda: materialize(_find_features_outside_extent(tables)),
        ],
    )
    return findings.join(outside_extent, ["origin_table", "orig_objectid"], "anti")


def check_near_edits(
    tables: Tables, checks: Checks, as_of: datetime, edited_routes: DataFrame
) -> tuple[DataFrame, Tables]:
    """Run checks on the features around the edited routes, and on the events of those routes.

    Returns the findings and a subset of the tables containing every geometry they reference.
    """
    edit_scope = build_validation_scope(tables, edited_routes, _MAX_SEARCH_RADIUS_M)
    findings = _evaluate_checks(
        _Scope(
            edit_scope.subjects, edit_scope.surroundings, as_of, edit_scope.route_ids
        ),
        checks,
    )
    geometry_tables = edit_scope.surroundings.replacing(
        calibration_point=edit_scope.subjects["calibration_point"]
    )
    return edit_scope.within_area(findings), geometry_tables


@dataclass(frozen=True)
class _Scope:
    """The features to validate (``subjects``) and the ``network`` they are compared against."""

    subjects: Tables
    network: Tables
    as_of: datetime
    route_ids: BloomFilter | None = None
    _lock: threading.Lock = field(default_factory=threading.Lock, init=False)

    def route_segments(self, predicate: str = "true") -> SegmentSet:
        """Return the segments of the network's active routes, materializing them on first access."""
        with self._lock:
            segments = self._route_segments
        return segments.subset(segments.rows.where(predicate))

    def subject_segments(self) -> SegmentSet | None:
        """Return the active route segments when validating the whole network, else ``None``."""
        return self.route_segments() if self.subjects is self.network else None

    @cached_property
    def _route_segments(self) -> SegmentSet:
        routes = self.network["milepoint"].where(is_active_as_of(self.as_of))
        return materialize_segments(routes, "route_id", "roadway_type")

    def sides(self, table: str, predicate: str = "true") -> tuple[DataFrame, DataFrame]:
        """Return a table's subject and network rows, as the same DataFrame object in a full run."""
        network_df = self.network[table].where(predicate)
        if self.subjects is self.network:
            return network_df, network_df
        return self.subjects[table].where(predicate), network_df

    def sharing_route_id(self, table: str) -> DataFrame:
        """Return a table, Bloom-filtered by route ID in a partial run (may keep extra rows)."""
        df = self.network[table]
        return self.route_ids.sift(df) if self.route_ids else df


def _evaluate_checks(scope: _Scope, checks: Checks) -> DataFrame:
    """Return one row per rule and flagged feature, with metadata from the first check to flag it."""
    if not checks.user_written:
        return _run_built_in_rules(scope, checks.built_in).drop("check_id")
    built_in_findings, user_findings = run_concurrently(
        scope.network.spark,
        [
            partial(_run_built_in_rules, scope, checks.built_in),
            partial(_run_user_rules, scope, checks),
        ],
    )
    findings = built_in_findings.unionByName(user_findings, allowMissingColumns=True)
    check_keys = [
        (c.rule_id, c.origin_table) for c in (*checks.built_in, *checks.user_written)
    ]
    if len(set(check_keys)) < len(check_keys):
        dedup_window = (
            "PARTITION BY rule_id, origin_table, orig_objectid ORDER BY check_id"
        )
        findings = findings.selectExpr(
            "*", f"row_number() OVER ({dedup_window}) AS rank"
        )
        findings = findings.where("rank = 1").drop("rank")
    return findings.drop("check_id")


def _run_built_in_rules(scope: _Scope, checks: Sequence[Row]) -> DataFrame:
    """Return one row per check and flagged feature, using the first check per rule and table."""
    spark = scope.network.spark
    checks_by_key = {
        (check.rule_id, check.origin_table): check for check in reversed(checks)
    }
    flags = empty_table(spark, _FLAG_SCHEMA)
    for family_flags in run_concurrently(
        spark, _rule_family_actions(scope, set(checks_by_key))
    ):
        flags = flags.unionByName(family_flags, allowMissingColumns=True)
    check_metadata = literal_table(
        spark, map(Row.asDict, checks_by_key.values()), custom.CHECK_SCHEMA
    )
    return flags.join(broadcast(check_metadata), ["rule_id", "origin_table"])


def _run_user_rules(scope: _Scope, checks: Checks) -> DataFrame:
    subjects = scope.subjects.replacing(
        route_event=scope.sharing_route_id("route_event")
    )
    findings, skip_reasons = custom.evaluate(subjects, checks.user_written)
    if checks.report_dir:
        custom.report_unusable(subjects, skip_reasons, checks.report_dir)
    return findings.withColumn("is_user_written", lit(True))


def _rule_family_actions(
    scope: _Scope, check_keys: set[tuple[str, str]]
) -> Iterator[Callable[[], DataFrame]]:
    """Yield a callable for each rule family that handles any of the (rule_id, table) pairs."""
    event_keys = {
        (r, t) for r, t in check_keys if r in EVENT_RULE_IDS and t not in FEATURE_TABLES
    }
    if event_keys:
        yield partial(_check_events, scope, sorted({layer for _, layer in event_keys}))
    unmatched_keys = check_keys - event_keys
    families = [
        ("milepoint", ["T6", "T7"], _check_connectivity),
        ("milepoint", ["T8"], _check_routes_without_centerline),
        ("centerline", ["T1", "T2"], _check_centerline_overlaps),
        ("milepoint", ["T3", "T4"], _check_local_road_overlaps),
        ("calibration_point", ["T5"], _check_points_off_route),
        ("milepoint", ["V9"], _check_unknown_codes),
        *(
            (
                t,
                get_feature_rule_ids(t, scope.as_of),
                partial(_check_per_feature_rules, t),
            )
            for t in FEATURE_TABLES
        ),
    ]
    for table, rule_ids, family in families:
        if selected_ids := [
            rule_id for rule_id in rule_ids if (rule_id, table) in check_keys
        ]:
            unmatched_keys -= {(rule_id, table) for rule_id in selected_ids}
            log.debug("checking %s on %s", ", ".join(selected_ids), table)
            yield partial(
                _materialize_flags, table, partial(family, scope, selected_ids)
            )
    for rule_id, table in sorted(unmatched_keys):
        log.warning("rule %s does not apply to %s and is skipped", rule_id, table)


def _materialize_flags(table: str, family: Callable[[], DataFrame]) -> DataFrame:
    columns = (
        "rule_id",
        f"'{table}' AS origin_table",
        "objectid AS orig_objectid",
        "route_id",
    )
    return materialize(family().selectExpr(*columns))


def _tag_with_rule(rule_id: str, violations: DataFrame) -> DataFrame:
    return violations.selectExpr("objectid", f"'{rule_id}' AS rule_id", "route_id")


def _check_events(scope: _Scope, layers: Sequence[str]) -> DataFrame:
    events, routes = map(scope.sharing_route_id, ("route_event", "milepoint"))
    return find_event_violations(events, routes, scope.as_of, layers)


def _check_per_feature_rules(
    table: str, scope: _Scope, rule_ids: Sequence[str]
) -> DataFrame:
    return find_feature_violations(scope.subjects[table], table, rule_ids, scope.as_of)


def _check_unknown_codes(scope: _Scope, _: Sequence[str]) -> DataFrame:
    violations = find_domain_violations(
        scope.subjects["milepoint"], scope.network["domain_value"]
    )
    return _tag_with_rule("V9", violations).distinct()


def _check_centerline_overlaps(scope: _Scope, _: Sequence[str]) -> DataFrame:
    related_lines = find_related_lines(
        *scope.sides("centerline"), T1=OVERLAPS, T2=CONTAINS
    )
    return related_lines.selectExpr("*", "string(NULL) AS route_id")


def _check_local_road_overlaps(scope: _Scope, _: Sequence[str]) -> DataFrame:
    subjects, roads = scope.sides(
        "milepoint", f"{LOCAL_ROAD} AND {is_active_as_of(scope.as_of)}"
    )
    segments = scope.route_segments(LOCAL_ROAD)
    related_lines = find_related_lines(
        subjects, roads, segments, T3=OVERLAPS, T4=CONTAINS
    )
    return related_lines.join(subjects.select("objectid", "route_id"), "objectid")


def _check_points_off_route(scope: _Scope, _: Sequence[str]) -> DataFrame:
    points = scope.subjects["calibration_point"].where(is_active_as_of(scope.as_of))
    segments = scope.route_segments().carrying("route_id")
    return _tag_with_rule("T5", find_points_off_segments(points, segments.rows))


def _check_connectivity(scope: _Scope, rule_ids: Sequence[str]) -> DataFrame:
    subjects, routes = scope.sides("milepoint", is_active_as_of(scope.as_of))
    network = Network.of(routes, scope.route_segments())
    checks = {
        "T6": dangles,
        "T7": partial(orphan_routes, drawn=scope.subject_segments()),
    }

    def run_rule(rule_id: str) -> DataFrame:
        return materialize(_tag_with_rule(rule_id, checks[rule_id](subjects, network)))

    results = run_concurrently(
        routes.sparkSession, [partial(run_rule, rule_id) for rule_id in rule_ids]
    )
    return reduce(DataFrame.union, results).distinct()


def _check_routes_without_centerline(scope: _Scope, _: Sequence[str]) -> DataFrame:
    routes = scope.subjects["milepoint"].where(is_active_as_of(scope.as_of))
    centerlines = scope.network["centerline"].where(is_active_as_of(scope.as_of))
    return _tag_with_rule(
        "T8",
        find_routes_without_centerline(routes, centerlines, scope.subject_segments()),
    )


def _find_features_outside_extent(tables: Tables) -> DataFrame:
    """Return centerlines and points whose bounding box is disjoint from the routes' extent.

    Bounding boxes are computed from finite coordinates only.
    """
    route_bbox = (
        tables["milepoint"]
        .selectExpr("inline(arrays_zip(shape.x, shape.y)) AS (x, y)")
        .where(all_finite("x", "y"))
        .selectExpr("array(min(x), max(x)) AS x", "array(min(y), max(y)) AS y")
        .first()
    )
    if route_bbox.x[0] is None:
        return empty_table(tables.spark, "origin_table STRING, orig_objectid BIGINT")

    def is_disjoint(min_template: str, max_template: str) -> str:
        return " OR ".join(
            f"{max_template.format(axis)} < {double(low)} OR {min_template.format(axis)} > {double(high)}"
            for axis, (low, high) in route_bbox.asDict().items()
        )

    starts_inside = f"NOT ({is_disjoint('get(shape, 0).{}', 'get(shape, 0).{}')})"
    bbox_is_outside = is_disjoint(
        f"array_min({FINITE_VERTICES}.{{}})", f"array_max({FINITE_VERTICES}.{{}})"
    )
    lines = tables["centerline"].where(f"IF({starts_inside}, false, {bbox_is_outside})")
    points = tables["calibration_point"].where(
        f"{all_finite('x', 'y')} AND ({is_disjoint('{}', '{}')})"
    )
    return lines.selectExpr(
        "'centerline' AS origin_table", "objectid AS orig_objectid"
    ).union(points.selectExpr("'calibration_point'", "objectid"))

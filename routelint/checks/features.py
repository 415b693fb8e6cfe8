"""Combined rules B1 to B9 and V1 to V8, for callers that only need to know which features fail."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from routelint.checks import geometry, ranges
from routelint.functions.shapes import HAS_SEVERAL_PATHS
from routelint.functions.values import is_active_as_of, labels_where
from routelint.operators.segments import vertex_windows
from routelint.sources.small import empty_table

_FLAG_SCHEMA = "objectid BIGINT, rule_id STRING, route_id STRING"


def get_feature_rule_ids(table: str, as_of: datetime) -> list[str]:
    """Return the ids of the single-feature rules that apply to ``table``."""
    return [*_get_row_rules(table, as_of), *_get_vertex_rules(table)]


def find_feature_violations(
    features: DataFrame, table: str, rule_ids: Collection[str], as_of: datetime
) -> DataFrame:
    """Return one (objectid, rule_id, route_id) row per feature and violated rule.

    The features are scanned once, regardless of how many rules are requested.
    """
    if "route_id" not in features.columns:
        features = features.selectExpr("*", "string(NULL) AS route_id")
    row_rules, vertex_rules = (
        {
            rule_id: predicate
            for rule_id, predicate in rules.items()
            if rule_id in rule_ids
        }
        for rules in (_get_row_rules(table, as_of), _get_vertex_rules(table))
    )
    if not vertex_rules:
        return _apply_rules(features, row_rules)
    evaluated = features.selectExpr(
        "objectid",
        "route_id",
        *(f"{predicate} AS {rule_id}" for rule_id, predicate in row_rules.items()),
        (
            f"IF({is_active_as_of(as_of)}, shape, NULL) AS shape"
            if table == "milepoint"
            else "shape"
        ),
    )
    # Emit row-level violations only on each feature's first vertex window.
    vertices = vertex_windows(evaluated, "objectid", "route_id", *row_rules, outer=True)
    first_window_rules = {
        rule_id: f"coalesce(vertex_no, 2) = 2 AND {rule_id}" for rule_id in row_rules
    }
    return _apply_rules(vertices, first_window_rules | vertex_rules).distinct()


def _apply_rules(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    if not rules:
        return empty_table(df.sparkSession, _FLAG_SCHEMA)
    return df.selectExpr(
        "objectid", f"explode({labels_where(rules)}) AS rule_id", "route_id"
    )


def _get_row_rules(table: str, as_of: datetime) -> dict[str, str]:
    if table == "calibration_point":
        return {
            **ranges.get_date_rules(table, as_of),
            "B3": f"{ranges.CALIBRATION_MEASURE_ERROR_REASON} IS NOT NULL",
            "V1": f"{geometry.POINT_ERROR_REASON} IS NOT NULL",
        }
    if table == "centerline":
        return {
            "V1": f"{geometry.LINE_ERROR_REASON} IS NOT NULL",
            "V2": HAS_SEVERAL_PATHS,
        }
    active_route_rules = {
        "V1": f"{geometry.LINE_ERROR_REASON} IS NOT NULL",
        "V4": geometry.HAS_CURVE,
        "V5": geometry.HAS_CLOSED_PATH,
        "V7": geometry.is_short(),
        "V8": geometry.HAS_DECREASING_MEASURE,
    }
    return {
        **ranges.get_date_rules(table, as_of),
        **ranges.ROUTE_MEASURE_RULES,
        **{
            rule_id: f"{is_active_as_of(as_of)} AND {predicate}"
            for rule_id, predicate in active_route_rules.items()
        },
    }


def _get_vertex_rules(table: str) -> dict[str, str]:
    return {
        "milepoint": {
            "V3": geometry.is_duplicate_vertex(),
            "V6": geometry.is_cutback(),
        },
        "centerline": {"V3": geometry.is_duplicate_vertex()},
    }.get(table, {})

"""Rules B1 to B9: range checks on dates and measures."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from routelint.config import (
    EARLIEST_DATE,
    MAX_CALIBRATION_MILES,
    MAX_VERTICES,
    START_MEASURE_MILES,
)
from routelint.functions.shapes import FIRST_MEASURE, LAST_MEASURE, VERTEX_COUNT
from routelint.functions.values import double, labels_where, timestamp_literal

# Rule ids for an invalid from_date and an invalid to_date, per table.
DATE_RULE_IDS = {"calibration_point": ("B1", "B2"), "milepoint": ("B4", "B5")}

CALIBRATION_MEASURE_ERROR_REASON = f"""
    CASE
        WHEN measure IS NULL OR isnan(measure) THEN 'missing'
        WHEN measure < 0 THEN 'negative'
        WHEN measure >= {double(MAX_CALIBRATION_MILES)} THEN 'too_large'
    END"""

ROUTE_MEASURE_RULES = {
    "B6": f"coalesce(abs({FIRST_MEASURE}) >= {double(START_MEASURE_MILES)}, true)",
    "B7": f"{FIRST_MEASURE} > {LAST_MEASURE}",
    "B8": f"{LAST_MEASURE} IS NULL",
    "B9": f"{VERTEX_COUNT} > {MAX_VERTICES}",
}


def get_date_rules(table: str, as_of: datetime) -> dict[str, str]:
    """Return predicates for start or end dates that are too early, in the future or out of order."""
    between_clause = (
        f"BETWEEN {timestamp_literal(EARLIEST_DATE)} AND {timestamp_literal(as_of)}"
    )
    start_rule_id, end_rule_id = DATE_RULE_IDS[table]
    return {
        start_rule_id: f"from_date IS NULL OR from_date NOT {between_clause} OR from_date > to_date",
        end_rule_id: f"to_date NOT {between_clause} OR to_date < from_date",
    }


def date_violations(features: DataFrame, table: str, as_of: datetime) -> DataFrame:
    """Return one row per feature and violated date rule, including inactive features."""
    return features.selectExpr(
        f"'{table}' AS origin_table",
        "objectid",
        f"explode({labels_where(get_date_rules(table, as_of))}) AS rule_id",
        "route_id",
        "from_date",
        "to_date",
    )


def calibration_measure_violations(points: DataFrame) -> DataFrame:
    """Rule B3: find points whose measure is missing, negative or too large."""
    return points.selectExpr(
        "objectid",
        "route_id",
        "nanvl(measure, NULL) AS measure",
        f"{CALIBRATION_MEASURE_ERROR_REASON} AS reason",
    ).where("reason IS NOT NULL")


def route_measure_violations(routes: DataFrame) -> DataFrame:
    """Rules B6 to B9: return one row per route and violated rule, including inactive routes."""
    return routes.selectExpr(
        "objectid",
        f"explode({labels_where(ROUTE_MEASURE_RULES)}) AS rule_id",
        "route_id",
        f"{FIRST_MEASURE} AS first_m",
        f"{LAST_MEASURE} AS last_m",
        f"{VERTEX_COUNT} AS vertex_count",
    )

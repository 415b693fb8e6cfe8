"""Deduplicate the shared review table and merge current violations into it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routelint.checks.attributes import ATTRIBUTE_RULES
from routelint.config import BASE_VERSION
from routelint.functions.values import struct, timestamp_literal
from routelint.operators.joins import lookup_join
from routelint.review.records import (
    FINDING_KEYS,
    NO_SESSION,
    get_max_record_id,
    create_open_records,
)

_MERGE_KEYS = ("rule_id", "orig_objectid")
_BASE_ROUTE_FILTER = f"origin_table = 'milepoint' AND version_name = '{BASE_VERSION}'"


def to_base_findings(violations: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert violations on base-version routes to findings with no session."""
    return violations.selectExpr(
        f"{NO_SESSION}L AS sessionid",
        f"'{BASE_VERSION}' AS version_name",
        "rule_id",
        "'milepoint' AS origin_table",
        "objectid AS orig_objectid",
        "route_id",
        *extra_columns,
    )


def get_earliest_records(records: DataFrame) -> DataFrame:
    """Return the earliest record per finding, with the finding's record_count and session_count."""
    order_columns = ("created_at", "record_id")
    value_columns = [
        name for name in records.columns if name not in (*order_columns, *FINDING_KEYS)
    ]
    return (
        records.groupBy(*FINDING_KEYS, "sessionid")
        .agg(
            expr(f"min({struct([*order_columns, *value_columns])}) AS earliest"),
            expr("count(*) AS records"),
        )
        .groupBy(*FINDING_KEYS)
        .agg(
            expr("min(earliest) AS earliest"),
            expr("sum(records) AS record_count"),
            expr("count(*) AS session_count"),
        )
        .selectExpr("*", "earliest.*")
        .selectExpr(*records.columns, "record_count", "session_count")
    )


def compute_merge_actions(records: DataFrame, violations: DataFrame) -> DataFrame:
    """Compare current violations with active records to assign 'insert', 'keep' or 'close'."""
    active_records = records.where(
        f"{_BASE_ROUTE_FILTER} AND rule_id IN {tuple(ATTRIBUTE_RULES)}"
        " AND review_status IN ('open', 'exception')"
    )
    action_expr = """
        CASE
            WHEN count(review_status) = 0 THEN 'insert'
            WHEN count(review_status) < count(*) THEN 'keep'
            WHEN count_if(review_status = 'open') > 0 THEN 'close'
        END"""
    return (
        active_records.selectExpr(*_MERGE_KEYS, "review_status")
        .union(violations.selectExpr("rule_id", "objectid", "NULL"))
        .groupBy(*_MERGE_KEYS)
        .agg(
            expr(f"{action_expr} AS merge_action"),
            expr("count_if(review_status = 'open') AS open_records"),
        )
        .where("merge_action IS NOT NULL")
    )


def apply_merge(
    records: DataFrame, violations: DataFrame, actions: DataFrame, as_of: datetime
) -> DataFrame:
    """Apply merge actions: mark open records as fixed on 'close' and add new ones on 'insert'."""
    close_keys = actions.where("merge_action = 'close'").selectExpr(
        *_MERGE_KEYS, "true AS is_closing"
    )
    should_close = f"is_closing AND {_BASE_ROUTE_FILTER} AND review_status = 'open'"
    updated = lookup_join(records, close_keys, _MERGE_KEYS, "left").withColumns(
        {
            "review_status": expr(f"IF({should_close}, 'fixed', review_status)"),
            "closed_at": expr(
                f"IF({should_close}, {timestamp_literal(as_of)}, closed_at)"
            ),
        }
    )
    insert_keys = actions.where("merge_action = 'insert'").select(*_MERGE_KEYS)
    new_findings = to_base_findings(violations).join(insert_keys, list(_MERGE_KEYS))
    inserted = create_open_records(new_findings, get_max_record_id(records), as_of)
    return updated.drop("is_closing").unionByName(inserted, allowMissingColumns=True)


def with_exceptions(violations: DataFrame, records: DataFrame) -> DataFrame:
    """Add each violation's exception record ID from any session; set ``presented`` if it has none."""
    exceptions = (
        records.where(f"{_BASE_ROUTE_FILTER} AND review_status = 'exception'")
        .groupBy("rule_id", expr("orig_objectid AS objectid"))
        .agg(expr("min(record_id) AS exception_record_id"))
    )
    return violations.join(exceptions, ["objectid", "rule_id"], "left").selectExpr(
        "*", "exception_record_id IS NULL AS presented"
    )

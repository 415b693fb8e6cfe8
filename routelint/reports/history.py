"""Progress and backlog metrics computed from the review history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routelint.operators.joins import lookup_join
from routelint.operators.ordered import OrderedGroups

# HyperLogLog sketches with 2^15 registers have a standard error of 0.6%.
SKETCH_BITS = 15

_IS_CLOSED = "coalesce(review_status IN ('fixed', 'exception'), false)"


def summarize_backlog(records: DataFrame) -> DataFrame:
    """Compute status counts, oldest open timestamp and median hours to close per table and rule."""
    group_keys = ["origin_table", "rule_id"]
    status_counts = records.groupBy(*group_keys).agg(
        expr(f"count_if(NOT {_IS_CLOSED}) AS open_records"),
        expr("count_if(review_status = 'fixed') AS fixed_records"),
        expr("count_if(review_status = 'exception') AS exception_records"),
        expr(f"min(IF({_IS_CLOSED}, NULL, created_at)) AS oldest_open"),
    )
    durations = records.where(f"{_IS_CLOSED} AND closed_at >= created_at").selectExpr(
        *group_keys,
        "record_id",
        "double(CAST(closed_at - created_at AS DECIMAL(20, 6))) / 3600 AS hours",
    )
    # Compute the median by rank; the built-in would buffer all of a rule's values in one task.
    groups = OrderedGroups.of(durations, group_keys, ["hours", "record_id"])
    ranked = groups.preceding(faster=("sum", "1"))
    medians = (
        lookup_join(ranked.rows, durations.groupBy(*group_keys).count(), group_keys)
        .where("2 * coalesce(faster, 0) BETWEEN count - 2 AND count")
        .groupBy(*group_keys)
        .agg(expr("avg(hours) AS median_close_hours"))
    )
    return status_counts.join(medians, group_keys, "left")


def estimate_flagged_features(records: DataFrame) -> DataFrame:
    """Count records and estimate distinct features per table, by month and overall (period 'ALL').

    The overall estimate merges the monthly sketches, so the history is scanned only once.
    """
    month_label_expr = "format_string('%04d-%02d', year(month), month(month))"
    return (
        records.groupBy(
            "origin_table", expr("trunc(date(created_at), 'month') AS month")
        )
        .agg(
            expr("count(*) AS records"),
            expr(f"hll_sketch_agg(orig_objectid, {SKETCH_BITS}) AS sketch"),
        )
        .selectExpr("*", f"explode(array({month_label_expr}, 'ALL')) AS period")
        .groupBy("origin_table", "period")
        .agg(
            expr("sum(records) AS record_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS feature_estimate"),
        )
    )

"""Streaming validation and deduplication of incoming inventory events and review records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routelint.checks.events import MaterializedRanges, with_rejection_reason
from routelint.review.records import DUPLICATE_KEYS
from routelint.session import run_concurrently
from routelint.sources.workspace import materialize
from routelint.streaming.runner import StreamRun
from routelint.tuning import HASHED_ROWS


def screen_events(run: StreamRun, as_of: datetime) -> DataFrame:
    """Append events to ``accepted``, or to ``quarantine`` with a reason. Return ``quarantine``."""
    ranges = MaterializedRanges.of(run.fixed("milepoint"), as_of)
    quarantine = run.append_table("quarantine")
    accepted = run.append_table("accepted")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = with_rejection_reason(batch_df, ranges, as_of)
        if ranges.size > HASHED_ROWS.get(run.spark):
            # Materialize once so that the two writes don't each shuffle the batch.
            validated = materialize(validated)
        writes = [
            lambda: quarantine.append(validated.where("reason IS NOT NULL"), batch_id),
            lambda: accepted.append(
                validated.where("reason IS NULL").drop("reason"), batch_id
            ),
        ]
        list(run_concurrently(run.spark, writes))

    run.each_batch(run.source("route_event"), process_batch)
    return quarantine.read()


def deduplicate_records(run: StreamRun) -> DataFrame:
    """Keep one row per session and finding in ``review``, counting the suppressed duplicates."""
    keys = DUPLICATE_KEYS["session"]
    findings = (
        run.source("review_record")
        .groupBy(*keys)
        .agg(
            expr("min(record_id) AS record_id"),
            expr("min(created_at) AS first_created_at"),
            expr("count(*) - 1 AS suppressed"),
        )
    )
    return run.keep_current(findings, "review", keys)

"""Streaming jobs. Each processes new data since its last run and returns its output table.

``options`` are ``StreamRun`` options, such as ``output_dir`` and ``interval``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from routelint.config import AS_OF
from routelint.sources.workspace import resolve_output_folder
from routelint.streaming import bursts, directions, edits, intake
from routelint.streaming.runner import StreamRun


def stream_edit_checks(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, **options
) -> DataFrame:
    """Check route attributes as edits arrive, without waiting for a validation run."""
    return edits.check_edits(_create_stream_run(spark, data_dir, **options), as_of)


def stream_version_state(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain the latest state of each route per edit version."""
    return edits.track_version_state(_create_stream_run(spark, data_dir, **options))


def stream_repeated_directions(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, **options
) -> DataFrame:
    """Update duplicate-direction findings as approved edits arrive, retracting resolved ones."""
    return directions.track_repeated_directions(
        _create_stream_run(spark, data_dir, **options), as_of
    )


def stream_event_checks(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, **options
) -> DataFrame:
    """Validate events on ingestion and quarantine those with no route or invalid measures."""
    rejected_events = intake.screen_events(
        _create_stream_run(spark, data_dir, **options), as_of
    )
    return rejected_events.select("layer", "objectid", "route_id", "reason")


def stream_edit_neighbours(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, **options
) -> DataFrame:
    """Queue routes within 10 metres of each incoming route edit for revalidation."""
    return edits.queue_neighbours(_create_stream_run(spark, data_dir, **options), as_of)


def stream_review_dedup(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Ingest findings from multiple runs, deduplicating within each review session."""
    return intake.deduplicate_records(
        _create_stream_run(spark, data_dir, **options)
    ).select(
        "record_id",
        "sessionid",
        "version_name",
        "rule_id",
        "origin_table",
        "orig_objectid",
        "first_created_at",
        "suppressed",
    )


def stream_edit_bursts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Group each version's edits into bursts by inactivity gap, so validation can run once per burst."""
    return bursts.track_bursts(_create_stream_run(spark, data_dir, **options))


def stream_daily_edit_quality(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, **options
) -> DataFrame:
    """Compute daily counts of incoming edits that violate attribute rules or arrive late."""
    return edits.count_daily(_create_stream_run(spark, data_dir, **options), as_of)


def _create_stream_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **pace
) -> StreamRun:
    return StreamRun(
        spark, data_dir, resolve_output_folder(spark, output_dir, "stream"), **pace
    )

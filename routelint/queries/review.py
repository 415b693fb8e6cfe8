"""Maintenance jobs and history reports for the shared review table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from routelint.config import AS_OF
from routelint.plans import review_upkeep
from routelint.reports import history
from routelint.sources.tables import Tables, read_table
from routelint.sources.workspace import resolve_output_folder


def review_store_dedup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a review table deduplicated across sessions, keeping each finding's first record."""
    output_folder = resolve_output_folder(spark, output_dir, "deduplicate")
    return review_upkeep.deduplicate(
        read_table(spark, data_dir, "review_record"), output_folder
    ).select(
        "record_id",
        "version_name",
        "rule_id",
        "origin_table",
        "orig_objectid",
        "sessionid",
        "review_status",
        "record_count",
        "session_count",
    )


def shared_exceptions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Present current shape findings for review unless they were already accepted as exceptions."""
    output_folder = resolve_output_folder(spark, output_dir, "exceptions")
    return review_upkeep.share_exceptions(Tables(spark, data_dir), as_of, output_folder)


def review_status_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Close resolved attribute findings and insert new ones."""
    output_folder = resolve_output_folder(spark, output_dir, "merge")
    return review_upkeep.merge_statuses(Tables(spark, data_dir), as_of, output_folder)


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open, fixed and exception record counts and the median time to close per rule."""
    return history.summarize_backlog(read_table(spark, data_dir, "review_record"))


def approx_flagged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of flagged features per table, by month and overall."""
    return history.estimate_flagged_features(
        read_table(spark, data_dir, "review_record")
    )

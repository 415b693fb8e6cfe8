"""End-to-end validation jobs that write their findings to a review table.

These are presets of ``plans.validation.validate``. If it raises because the job has no version
or session, they log the error and return an empty DataFrame.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from routelint.config import AS_OF, DEFAULT_EDIT_VERSION
from routelint.errors import UnresolvedJobError
from routelint.plans import all_jobs, custom
from routelint.plans.catalogue import load_catalogue
from routelint.plans.validation import RESULT_SCHEMA, Validation, validate
from routelint.sources.small import empty_table
from routelint.sources.tables import Tables
from routelint.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def attribute_validation_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, **options
) -> DataFrame:
    """Check the attributes and county orders of the routes that one editor changed."""
    validation = Validation(stages=["attributes"], **options)
    return _run_validation(spark, data_dir, output_dir, validation).drop(
        "stage", "severity"
    )


def attribute_validation_full_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, **options
) -> DataFrame:
    """Check the attributes and county orders of every active route."""
    validation = Validation(stages=["attributes"], full_network=True, **options)
    return _run_validation(spark, data_dir, output_dir, validation).drop(
        "stage", "severity"
    )


def network_sql_validation_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, **options
) -> DataFrame:
    """Run both consistency rules over the entire active network."""
    validation = Validation(stages=["network"], **options)
    return _run_validation(spark, data_dir, output_dir, validation).drop(
        "stage", "severity"
    )


def batch_checks_full_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, **options
) -> DataFrame:
    """Run the main catalogue over the network's full extent."""
    validation = Validation(stages=["batch"], full_network=True, **options)
    return _run_validation(spark, data_dir, output_dir, validation).drop("stage")


def batch_checks_on_edits_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, **options
) -> DataFrame:
    """Run the main catalogue on all features within 10 metres of one editor's changed routes."""
    return _run_validation(
        spark, data_dir, output_dir, Validation(stages=["batch"], **options)
    ).drop("stage")


def trial_catalogue_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, **options
) -> DataFrame:
    """Run the test catalogue, which also flags routes without a centerline, near the edits."""
    validation = Validation(stages=["batch"], catalogue="test", **options)
    return _run_validation(spark, data_dir, output_dir, validation).drop("stage")


def all_validations_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, **options
) -> DataFrame:
    """Validate one editor's changes and nearby features, then check network-wide consistency."""
    return _run_validation(spark, data_dir, output_dir, Validation(**options))


def all_validations_full_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, **options
) -> DataFrame:
    """Run all three validation stages on the entire network."""
    return _run_validation(
        spark, data_dir, output_dir, Validation(full_network=True, **options)
    )


def edit_version_batch_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, **options
) -> DataFrame:
    """Run batch checks on the editor's own version, skipping events.

    A finding is new only if it has no duplicate anywhere in the review store.
    """
    validation = Validation(
        stages=["batch"],
        catalogue="temp",
        check_events=False,
        version_choice="edit",
        duplicate_scope="store",
        **options,
    )
    return _run_validation(spark, data_dir, output_dir, validation).drop("stage")


def user_rules_version_job(
    spark: SparkSession,
    data_dir: str,
    *,
    version_name: str = DEFAULT_EDIT_VERSION,
    user_catalogues: Sequence[str] = ("custom",),
    output_dir: str | None = None,
    **options,
) -> DataFrame:
    """Validate one editor's changes in a named version with built-in and user-defined checks."""
    validation = Validation(
        version_name=version_name, user_catalogues=user_catalogues, **options
    )
    return _run_validation(spark, data_dir, output_dir, validation)


def validate_all_edit_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the attribute rules for every workflow job, each in its own version and session."""
    output_folder = resolve_output_folder(spark, output_dir, "all-jobs")
    findings = all_jobs.validate_all_jobs(Tables(spark, data_dir), as_of, output_folder)
    return findings.drop("origin_table", "sessionid")


def custom_sql_checks_job(
    spark: SparkSession,
    data_dir: str,
    *,
    catalogue: str = "custom",
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a catalogue's user-defined SQL predicates on all rows of their tables or layers."""
    tables = Tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir, "custom-sql")
    checks = [
        check
        for check in load_catalogue(tables, catalogue)
        if check.check_kind == "sql"
    ]
    return custom.run_custom_checks(tables, checks, as_of, output_folder).select(
        "check_id", "rule_id", "origin_table", "orig_objectid", "route_id", "severity"
    )


def custom_geometry_checks_job(
    spark: SparkSession,
    data_dir: str,
    *,
    catalogue: str = "custom",
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Check all lines against a catalogue's custom vertex, length, spacing and angle thresholds."""
    tables = Tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir, "custom-geometry")
    checks = [
        check
        for check in load_catalogue(tables, catalogue)
        if check.check_kind != "sql"
    ]
    return custom.run_custom_checks(tables, checks, as_of, output_folder).select(
        "check_id", "rule_id", "origin_table", "orig_objectid", "severity"
    )


def _run_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None, validation: Validation
) -> DataFrame:
    output_folder = resolve_output_folder(spark, output_dir, "validation")
    try:
        return validate(Tables(spark, data_dir), validation, output_folder).findings
    except UnresolvedJobError as error:
        log.error("nothing was validated: %s", error)
        return empty_table(spark, RESULT_SCHEMA)

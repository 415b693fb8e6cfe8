"""Batch attribute validation for all workflow jobs, each in its own version and session."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from routelint.checks.attributes import attribute_violations, with_violated_rules
from routelint.editing.resolve import with_session, with_version
from routelint.editing.selection import join_jobs_to_edited_routes, is_edited
from routelint.editing.versions import is_active_edit, get_latest_edits
from routelint.operators.joins import lookup_join
from routelint.review.records import ReviewTable
from routelint.sources.outputs import SnapshotTable
from routelint.sources.tables import Tables
from routelint.sources.workspace import materialize

_IS_RESOLVED = "sessionid IS NOT NULL AND version_name IS NOT NULL"


def validate_all_jobs(tables: Tables, as_of: datetime, output_dir: str) -> DataFrame:
    """Write every job's findings to ``<output_dir>/review`` and return them.

    Jobs without a version or session are written to ``<output_dir>/unresolved_jobs`` instead.
    """
    jobs = with_session(tables["edit_job"], tables["reviewer_session"])
    jobs = materialize(with_version(jobs, tables["db_version"]))
    unresolved_table = SnapshotTable(tables.spark, f"{output_dir}/unresolved_jobs")
    unresolved_table.replace(jobs.where(f"NOT ({_IS_RESOLVED})"))
    findings = materialize(
        job_findings(
            jobs.where(_IS_RESOLVED),
            tables["milepoint"],
            tables["milepoint_edit"],
            as_of,
        )
    )
    review_table = ReviewTable(tables.spark, f"{output_dir}/review")
    review_table.add_findings(findings, as_of)
    return findings


def job_findings(
    jobs: DataFrame, routes: DataFrame, edits: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per resolved job, edited route and violated rule.

    To avoid building each version's network, every base row and edit is validated once. A job's
    findings are the invalid base rows its version hasn't modified, plus its version's invalid edits.
    """
    route_cols = ("objectid", "route_id", "edited_by", "edited_date")
    route_violations = materialize(
        attribute_violations(routes, as_of).select(*route_cols, "rule_id")
    )
    validated_edits = with_violated_rules(
        edits, is_active_edit(as_of), "rule_ids"
    ).selectExpr("version_name AS edit_version", "edit_id", *route_cols, "rule_ids")
    edit_keys = ["objectid", "edit_version"]
    latest_edits = get_latest_edits(validated_edits, *edit_keys)
    edit_violations = latest_edits.selectExpr("*", "explode(rule_ids) AS rule_id")
    jobs = jobs.selectExpr(
        "*", "IF(version_kind = 'edit', version_name, NULL) AS edit_version"
    )
    base_findings = join_jobs_to_edited_routes(route_violations, jobs).join(
        edits.select("objectid", "version_name").toDF(*edit_keys), edit_keys, "anti"
    )
    edit_findings = lookup_join(edit_violations, jobs, ["edit_version"]).where(
        is_edited("owned_by", "started_date")
    )
    output_cols = (
        "job_id",
        "rule_id",
        "'milepoint' AS origin_table",
        "objectid AS orig_objectid",
        "route_id",
        "sessionid",
        "session_name",
        "version_name",
    )
    return base_findings.selectExpr(*output_cols).union(
        edit_findings.selectExpr(*output_cols)
    )

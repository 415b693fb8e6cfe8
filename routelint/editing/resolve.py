"""Resolve the review session and data version of workflow jobs.

Username casing is inconsistent, so each lookup tries several case variants in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from routelint.config import BASE_VERSION, BASE_VERSION_HINT
from routelint.functions.accounts import edit_version_name, strip_domain
from routelint.operators.joins import lookup_join


def with_session(jobs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``sessionid``, ``session_name`` and ``matched_as`` to rows with job_id and owned_by.

    Selects the latest session named after the job, using the first case variant of the owner that
    matches: 'given', 'lower' or 'upper'. If none matches, ``matched_as`` is 'missing'.
    """
    username_variants = jobs.selectExpr(
        "job_id",
        "posexplode(array(owned_by, lower(owned_by), upper(owned_by))) AS (try_no, username)",
    )
    job_sessions = sessions.selectExpr("sessionname AS job_id", "username", "sessionid")
    best_matches = (
        lookup_join(job_sessions, username_variants, ["job_id", "username"])
        .groupBy("job_id")
        .agg(expr("max(struct(-try_no AS preference, sessionid)) AS best"))
    )
    return jobs.join(best_matches, "job_id", "left").selectExpr(
        *jobs.columns,
        "best.sessionid",
        "concat('Session ', best.sessionid, ' : ', job_id) AS session_name",
        "coalesce(elt(1 - best.preference, 'given', 'lower', 'upper'), 'missing') AS matched_as",
    )


def with_version(jobs: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``version_name`` and ``version_kind`` to rows with job_id, owned_by and version_choice.

    Uses the 'base' version if the job requests it and it exists, falling back to the job's 'edit'
    version. If that does not exist either, ``version_kind`` is 'missing'.
    """
    case_variants = ("account", "upper(account)", "lower(account)")
    candidate_names = ", ".join(
        edit_version_name(variant, "job_id") for variant in case_variants
    )
    edit_versions = (
        jobs.selectExpr("job_id", f"{strip_domain('owned_by')} AS account")
        .selectExpr(
            "job_id", f"posexplode(array({candidate_names})) AS (try_no, version_name)"
        )
        .join(versions.select("version_name"), "version_name")
        .groupBy("job_id")
        .agg(expr("min_by(version_name, try_no) AS own_version"))
    )
    base_version = when(
        expr("version_choice = 'base'"), _get_base_version(versions).scalar()
    )
    kind_expr = """
        CASE
            WHEN base_version IS NOT NULL THEN 'base'
            WHEN own_version IS NOT NULL THEN 'edit'
            ELSE 'missing'
        END"""
    return (
        jobs.join(edit_versions, "job_id", "left")
        .withColumn("base_version", base_version)
        .selectExpr(
            *jobs.columns,
            "coalesce(base_version, own_version) AS version_name",
            f"{kind_expr} AS version_kind",
        )
    )


def _get_base_version(versions: DataFrame) -> DataFrame:
    """Return one row: ``BASE_VERSION`` if present, else the minimum name containing the hint."""
    return versions.where(
        f"contains(lower(version_name), '{BASE_VERSION_HINT}')"
    ).selectExpr(
        f"IF(bool_or(version_name = '{BASE_VERSION}'), '{BASE_VERSION}', min(version_name))"
    )

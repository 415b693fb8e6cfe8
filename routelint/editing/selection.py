"""Select the routes an editor has changed since a job started. Callers must pass active routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from routelint.config import EditJob
from routelint.functions.accounts import editor_aliases
from routelint.functions.values import timestamp_literal
from routelint.operators.joins import lookup_join, salted_join


def edited_routes(routes: DataFrame, job: EditJob) -> DataFrame:
    """Return a job's edited routes. Owner aliases are constant-folded, allowing filter pushdown."""
    return (
        routes.withColumn("owned_by", lit(job.owner))
        .where(is_edited("owned_by", timestamp_literal(job.started)))
        .drop("owned_by")
    )


def is_edited(owner: str, started: str) -> str:
    """Return a SQL predicate for routes last edited by ``owner`` at or after ``started``."""
    return f"edited_by IN ({', '.join(editor_aliases(owner))}) AND edited_date >= {started}"


def explode_editor_aliases(jobs: DataFrame) -> DataFrame:
    """Return one row per job and owner alias (``edited_by``), with all aliases in ``editor``."""
    aliases_expr = f"array_distinct(array({', '.join(editor_aliases('owned_by'))}))"
    jobs_with_aliases = jobs.where("owned_by IS NOT NULL").selectExpr(
        "*", f"{aliases_expr} AS editor"
    )
    return jobs_with_aliases.selectExpr("*", "explode(editor) AS edited_by")


def join_jobs_to_edited_routes(routes: DataFrame, jobs: DataFrame) -> DataFrame:
    """Join each job to its edited routes using an equi-join on editor aliases."""
    jobs = explode_editor_aliases(jobs)
    earliest_starts = jobs.groupBy("edited_by").agg(
        expr("min(started_date) AS earliest_start")
    )
    candidate_routes = lookup_join(routes, earliest_starts, ["edited_by"]).where(
        "edited_date >= earliest_start"
    )
    job_routes = salted_join(candidate_routes.drop("earliest_start"), jobs, "edited_by")
    return job_routes.where("edited_date >= started_date")

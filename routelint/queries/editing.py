"""Queries for workflow jobs, edit versions and the areas affected by edits."""

from __future__ import annotations

from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from routelint.config import (
    AS_OF,
    DEFAULT_EDIT_VERSION,
    DEFAULT_JOB,
    EDIT_BUFFER_M,
    SNAP_M,
    EditJob,
)
from routelint.editing import areas, resolve, selection, stranding, versions
from routelint.functions.shapes import VERTEX_COUNT
from routelint.functions.values import is_active_as_of, timestamp_literal
from routelint.operators import buffers
from routelint.operators.networks import hops_to_sources
from routelint.operators.segments import segments
from routelint.plans.publishing import post_edits
from routelint.sources.outputs import SnapshotTable
from routelint.sources.tables import Tables, read_active, read_table
from routelint.sources.workspace import resolve_output_folder

_ROUTE_SUMMARY_COLUMNS = (
    "objectid",
    "route_id",
    "dot_id",
    "county_order",
    "direction",
    "roadway_type",
    "from_date",
    "to_date",
    "edited_by",
    f"{VERTEX_COUNT} AS vertex_count",
    "edit_id",
)


def resolve_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each workflow job's review session, allowing for inconsistent case in user names."""
    tables = Tables(spark, data_dir)
    jobs = resolve.with_session(tables["edit_job"], tables["reviewer_session"])
    return jobs.select("job_id", "sessionid", "session_name", "matched_as")


def resolve_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the data version that each workflow job must validate, keeping unmatched jobs."""
    tables = Tables(spark, data_dir)
    jobs = resolve.with_version(tables["edit_job"], tables["db_version"])
    return jobs.select("job_id", "version_name", "version_kind")


def edited_routes_per_job(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the active routes edited by each workflow job's owner since the job started."""
    columns = ("objectid", "route_id", "edited_date")
    routes = read_active(spark, data_dir, "milepoint", as_of).select(
        "edited_by", *columns
    )
    edited = selection.join_jobs_to_edited_routes(
        routes, read_table(spark, data_dir, "edit_job")
    )
    return edited.select("job_id", *columns)


def area_routes_per_job(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count each job's edited routes and the active routes within 10 metres of them."""
    routes = read_active(spark, data_dir, "milepoint", as_of)
    return areas.compute_scope_sizes(routes, read_table(spark, data_dir, "edit_job"))


def area_of_interest(
    spark: SparkSession,
    data_dir: str,
    *,
    job: EditJob = DEFAULT_JOB,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return all features that intersect the 10-metre buffer around a job's edited routes."""
    tables = Tables(spark, data_dir)
    edited = selection.edited_routes(
        tables["milepoint"].where(is_active_as_of(as_of)), job
    )
    return areas.get_area_of_interest(edited, tables)


def edit_area_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    job: EditJob = DEFAULT_JOB,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Cluster a job's edited routes into work areas by dissolving their buffers."""
    routes = read_active(spark, data_dir, "milepoint", as_of)
    return areas.build_work_areas(selection.edited_routes(routes, job))


def edit_buffer_area(
    spark: SparkSession,
    data_dir: str,
    *,
    job: EditJob = DEFAULT_JOB,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Estimate the buffer area of each of a job's work areas, to within 2%."""
    area_segments, members = _work_area_segments(spark, data_dir, job, as_of)
    counts = members.where("objectid = area_id").select("area_id", "area_routes")
    return counts.join(buffers.buffer_areas(area_segments, EDIT_BUFFER_M), "area_id")


def edit_buffer_polygons(
    spark: SparkSession,
    data_dir: str,
    *,
    job: EditJob = DEFAULT_JOB,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the dissolved buffer around a job's edited routes as polygons with holes.

    A work area has one polygon unless its routes have disjoint paths. Each row is a ring, or a
    chunk of a long ring; see ``operators.buffers.buffer_polygons`` for the schema.
    """
    area_segments, _ = _work_area_segments(spark, data_dir, job, as_of)
    polygons = SnapshotTable(
        spark, f"{resolve_output_folder(spark, output_dir, 'buffer')}/polygons"
    )
    return polygons.replace(buffers.buffer_polygons(area_segments, EDIT_BUFFER_M))


def edit_impact_hops(
    spark: SparkSession,
    data_dir: str,
    *,
    job: EditJob = DEFAULT_JOB,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute the hop count from each active route to a job's edited routes."""
    routes = read_active(spark, data_dir, "milepoint", as_of).withColumn(
        "owner", lit(job.owner)
    )
    return hops_to_sources(
        routes, selection.is_edited("owner", timestamp_literal(job.started)), SNAP_M
    )


def version_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    version_name: str = DEFAULT_EDIT_VERSION,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a snapshot of an edit version's route table to a directory named after the version."""
    tables = Tables(spark, data_dir)
    routes = versions.get_version_routes(
        tables["milepoint"], tables["milepoint_edit"], version_name
    )
    folder = resolve_output_folder(spark, output_dir, "snapshot")
    snapshot = SnapshotTable(spark, f"{folder}/version-{quote(version_name, safe='')}")
    return snapshot.replace(routes).selectExpr(*_ROUTE_SUMMARY_COLUMNS)


def post_approved_edits(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the edits of all approved versions into a persisted copy of the base route table."""
    posted = post_edits(
        Tables(spark, data_dir), resolve_output_folder(spark, output_dir, "post")
    )
    return posted.selectExpr(*_ROUTE_SUMMARY_COLUMNS)


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes with conflicting final states across edit versions."""
    return versions.find_conflicts(read_table(spark, data_dir, "milepoint_edit"))


def version_violation_changes(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the attribute violations that each edit version introduces or resolves."""
    tables = Tables(spark, data_dir)
    return versions.diff_violations(
        tables["milepoint"], tables["milepoint_edit"], as_of
    )


def events_stranded_by_edits(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find events each edit version would orphan or leave outside their route's measure range."""
    tables = Tables(spark, data_dir)
    return stranding.find_invalidated_events(
        tables["route_event"], tables["milepoint"], tables["milepoint_edit"], as_of
    )


def version_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's root and the pending edits along that path, or flag broken lineage."""
    tables = Tables(spark, data_dir)
    return versions.get_version_lineage(tables["db_version"], tables["milepoint_edit"])


def _work_area_segments(
    spark: SparkSession, data_dir: str, job: EditJob, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the edited routes' segments with their area_id, and each area's member routes."""
    edited = selection.edited_routes(
        read_active(spark, data_dir, "milepoint", as_of), job
    )
    members = areas.build_work_areas(edited)
    return segments(edited.join(members, "objectid"), "area_id"), members

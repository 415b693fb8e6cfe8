"""Validate a workflow job and record the findings in its review session.

A run has up to three stages, which share one data version and one session:

``attributes``
    Identifier, roadway-type and county-order rules on the edited routes.
``batch``
    A catalogue of date, measure, geometry, topology and event checks around the edited routes,
    and any catalogues of user-defined checks.
``network``
    The two consistency rules, always on all active routes.

With ``full_network`` the first two cover the whole network. Stages are computed concurrently and
committed sequentially, each in a single write, so a failure never loses an earlier stage or leaves
it partially written.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from routelint.checks import roadways
from routelint.checks.attributes import ATTRIBUTE_RULES, attribute_violations
from routelint.checks.events import EVENT_RULE_IDS
from routelint.config import AS_OF, DEFAULT_JOB, EditJob
from routelint.editing.resolve import with_session, with_version
from routelint.editing.selection import edited_routes
from routelint.editing.versions import get_version_routes
from routelint.errors import InputError, SettingError, UnresolvedJobError
from routelint.functions.values import is_active_as_of
from routelint.plans.catalogue import check_full_extent, check_near_edits, load_checks
from routelint.review.records import DUPLICATE_KEYS, ReviewTable, mark_new_findings
from routelint.review.shapes import with_shapes
from routelint.session import run_concurrently
from routelint.sources.files import Folder, ScratchFolder
from routelint.sources.outputs import SnapshotTable
from routelint.sources.small import empty_table, literal_table
from routelint.sources.tables import Tables
from routelint.sources.workspace import (
    materialize,
    materialize_and_count,
    get_checkpoint_folder,
    short_lived_tables,
)

log = logging.getLogger(__name__)

STAGES = ("attributes", "batch", "network")

# Version kinds accepted by each choice, in order of preference.
VERSION_CHOICES = {
    "base": ("base",),
    "edit": ("edit",),
    "base-or-edit": ("base", "edit"),
}

_FINDING_SCHEMA = """
    rule_id STRING, origin_table STRING, orig_objectid BIGINT, route_id STRING,
    check_title STRING, severity INT"""
RESULT_SCHEMA = f"""
    stage STRING, {_FINDING_SCHEMA}, session_name STRING, version_name STRING, is_new BOOLEAN"""

_TITLES = {
    **{rule_id: rule.title for rule_id, rule in ATTRIBUTE_RULES.items()},
    **roadways.ROADWAY_RULE_TITLES,
}


@dataclass(frozen=True)
class Validation:
    """Configuration for a validation run.

    ``version_name`` overrides ``version_choice``. With ``strict``, a selected route of unknown
    roadway type fails the run with ``InputError`` instead of being reported as A0. The SQL and
    threshold checks in ``user_catalogues`` run in addition to the checks in ``catalogue``.
    """

    job: EditJob = DEFAULT_JOB
    as_of: datetime = AS_OF
    stages: Sequence[str] = STAGES
    full_network: bool = False
    catalogue: str = "main"
    user_catalogues: Sequence[str] = ()
    check_events: bool = True
    version_choice: str = "base"
    version_name: str | None = None
    duplicate_scope: str = "session"
    strict: bool = False

    def __post_init__(self) -> None:
        choices = [
            *(("stage", stage, STAGES) for stage in self.stages or [None]),
            ("full_network", self.full_network, (True, False)),
            ("version_choice", self.version_choice, VERSION_CHOICES),
            ("duplicate_scope", self.duplicate_scope, DUPLICATE_KEYS),
        ]
        for name, value, allowed in choices:
            if value not in allowed:
                raise SettingError(
                    f"{name} must be one of {list(allowed)}, not {value!r}"
                )


class Target(NamedTuple):
    """The data version that a job validates, and the review session that stores its findings."""

    version_name: str
    version_kind: str
    sessionid: int
    session_name: str


class StageCount(NamedTuple):
    """A stage's total finding count, and the number this run appended to the review table."""

    findings: int
    appended: int


class ValidationResult(NamedTuple):
    """All findings, with the columns of ``RESULT_SCHEMA``, and their counts per stage."""

    findings: DataFrame
    counts: dict[str, StageCount]


def validate(
    tables: Tables, validation: Validation, output_dir: str, run_id: str | None = None
) -> ValidationResult:
    """Run a validation and append its new findings, with shapes, to ``<output_dir>/review``.

    Reruns are idempotent. Retrying an interrupted run with the same ``run_id`` also reuses its
    checkpointed stages. Raises ``UnresolvedJobError`` if the version or session is missing.
    User-defined checks that cannot run are listed with reasons in ``<output_dir>/unusable_checks``.
    """
    log.debug("reading %s for %s", tables.data_dir, validation)
    target = resolve_job(tables, validation)
    run_id = run_id or uuid.uuid4().hex
    log.info(
        "run %s validates %s into %s", run_id, target.version_name, target.session_name
    )
    # Stages are checkpointed in the shared directory, keyed by run id and parameters.
    run_key = sha256(
        repr((run_id, tables.data_dir, validation, target)).encode()
    ).hexdigest()
    parent = f"{get_checkpoint_folder(tables.spark)}/routelint"
    name = f"run-{run_key}"
    is_resumed = Folder(tables.spark, parent).has(name)
    scratch_folder = None if is_resumed else ScratchFolder(tables.spark, parent, name)
    with short_lived_tables(tables.spark):
        findings, counts = _run_stages(
            tables, validation, target, output_dir, f"{parent}/{name}"
        )
    if scratch_folder:
        findings = materialize(findings)
        scratch_folder.remove()
    return ValidationResult(findings, counts)


def _run_stages(
    tables: Tables,
    validation: Validation,
    target: Target,
    output_dir: str,
    run_dir: str,
) -> ValidationResult:
    spark = tables.spark
    if target.version_kind == "edit":
        routes = get_version_routes(
            tables["milepoint"],
            tables["milepoint_edit"],
            target.version_name,
            read_often=True,
        )
        tables = tables.replacing(milepoint=routes)
    history = tables["review_record"]

    def compute_stage(stage: str) -> tuple[DataFrame, Tables]:
        checkpoint = SnapshotTable(spark, f"{run_dir}/{stage}")
        if checkpoint.exists():
            log.info("stage %s: reusing the findings of an earlier attempt", stage)
            return checkpoint.read(), tables
        findings, feature_tables = _check_stage(tables, validation, stage, output_dir)
        session_findings = _assign_to_session(
            findings, target, history, validation.duplicate_scope
        )
        return checkpoint.replace(session_findings), feature_tables

    review = ReviewTable(spark, f"{output_dir}/review", history)
    stages = [stage for stage in STAGES if stage in validation.stages]
    result = empty_table(spark, RESULT_SCHEMA)
    counts = {}
    with closing(
        run_concurrently(spark, [partial(compute_stage, stage) for stage in stages])
    ) as stage_results:
        for stage, (findings, feature_tables) in zip(
            stages, stage_results, strict=True
        ):
            counts[stage] = _record_findings(
                findings, review, feature_tables, validation, target.sessionid
            )
            log.info("stage %s: %d findings, %d appended", stage, *counts[stage])
            result = result.union(
                findings.selectExpr(f"'{stage}'", *result.columns[1:])
            )
    return ValidationResult(result, counts)


def resolve_job(tables: Tables, validation: Validation) -> Target:
    """Find the job's version and session, or raise ``UnresolvedJobError``."""
    job = validation.job
    requested_version = validation.version_name
    allowed_kinds = VERSION_CHOICES[
        validation.version_choice if requested_version is None else "base"
    ]
    job_df = literal_table(
        tables.spark,
        [
            {
                "job_id": job.job_id,
                "owned_by": job.owner,
                "version_choice": allowed_kinds[0],
            }
        ],
        "job_id STRING, owned_by STRING, version_choice STRING",
    )
    is_job_session = col("sessionname") == job.job_id
    version, session = run_concurrently(
        tables.spark,
        [
            lambda: with_version(job_df, tables["db_version"]).first(),
            lambda: with_session(
                job_df, tables["reviewer_session"].where(is_job_session)
            ).first(),
        ],
    )
    version_name = version.version_name
    kind = version.version_kind
    if requested_version is not None:
        if (
            tables["db_version"]
            .where(col("version_name") == requested_version)
            .isEmpty()
        ):
            raise UnresolvedJobError(f"there is no version {requested_version}")
        version_name, kind = requested_version, (
            kind if requested_version == version_name else "edit"
        )
    elif kind not in allowed_kinds:
        candidates = tables["db_version"].where(
            col("version_name").endswith(job.job_id)
        )
        raise UnresolvedJobError(
            f"{job.owner} has no {' or '.join(allowed_kinds)} version for job {job.job_id};"
            f" versions named after that job: {[row.version_name for row in candidates.take(10)]}"
        )
    if session.sessionid is None:
        raise UnresolvedJobError(
            f"{job.owner} has no review session for job {job.job_id}"
        )
    return Target(version_name, kind, session.sessionid, session.session_name)


def stage_findings(
    tables: Tables, validation: Validation, stage: str, report_dir: str | None = None
) -> DataFrame:
    """Return one stage's findings without recording them. No review session is required."""
    findings, _ = _check_stage(tables, validation, stage, report_dir)
    return findings


def _check_stage(
    tables: Tables, validation: Validation, stage: str, report_dir: str | None
) -> tuple[DataFrame, Tables]:
    """Return a stage's findings and the (possibly filtered) tables that contain their shapes."""
    routes = tables["milepoint"].where(is_active_as_of(validation.as_of))
    selected = (
        routes if validation.full_network else edited_routes(routes, validation.job)
    )
    if stage == "network":
        return _with_check_titles(roadways.find_consistency_violations(routes)), tables
    if stage == "attributes":
        if not validation.full_network:
            selected = materialize(selected)
            tables = tables.replacing(milepoint=selected)
            routes = roadways.materialize_roadway_routes(selected, routes)
        violations = attribute_violations(selected, validation.as_of)
        if validation.strict and (
            unknown_type_row := violations.where("rule_id = 'A0'").first()
        ):
            raise InputError(
                f"route {unknown_type_row.objectid} has an unknown roadway type"
            )
        return (
            _with_check_titles(
                violations, roadways.find_county_order_violations(selected, routes)
            ),
            tables,
        )
    checks = load_checks(
        tables, validation.catalogue, validation.user_catalogues, report_dir
    )
    if not validation.check_events:
        non_event_checks = [
            check for check in checks.built_in if check.rule_id not in EVENT_RULE_IDS
        ]
        checks = replace(checks, built_in=non_event_checks)
    if validation.full_network:
        return check_full_extent(tables, checks, validation.as_of), tables
    edited, count = materialize_and_count(selected.select("objectid", "shape"))
    if not count:
        log.warning(
            "no routes edited since %s; the catalogue is not run",
            validation.job.started,
        )
        return empty_table(tables.spark, _FINDING_SCHEMA), tables
    log.info("checking the surroundings of %d edited routes", count)
    return check_near_edits(tables, checks, validation.as_of, edited)


def all_findings(tables: Tables, validation: Validation) -> DataFrame:
    """Return the findings of all configured stages without recording them."""
    stages = [
        partial(stage_findings, tables, validation, stage)
        for stage in validation.stages
    ]
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union, run_concurrently(tables.spark, stages))


def _with_check_titles(*violations: DataFrame) -> DataFrame:
    """Convert attribute and roadway violations to findings with check titles and null severity."""
    columns = (
        "rule_id",
        "'milepoint' AS origin_table",
        "objectid AS orig_objectid",
        "route_id",
    )
    flags = reduce(DataFrame.union, (df.selectExpr(*columns) for df in violations))
    titles = literal_table(
        flags.sparkSession,
        (
            {"rule_id": rule_id, "check_title": title}
            for rule_id, title in _TITLES.items()
        ),
        "rule_id STRING, check_title STRING, severity INT",
    )
    return flags.join(broadcast(titles), "rule_id")


def _assign_to_session(
    findings: DataFrame, target: Target, history: DataFrame, scope: str
) -> DataFrame:
    session_findings = findings.withColumns(
        {
            "sessionid": lit(target.sessionid).cast("bigint"),
            "session_name": lit(target.session_name),
            "version_name": lit(target.version_name),
        }
    )
    scoped_history = history.where(col("version_name") == target.version_name)
    if scope == "session":
        scoped_history = scoped_history.where(f"sessionid = {target.sessionid}")
    return mark_new_findings(session_findings, scoped_history, scope)


def _record_findings(
    findings: DataFrame,
    review: ReviewTable,
    tables: Tables,
    validation: Validation,
    sessionid: int,
) -> StageCount:
    total_count, new_count = findings.selectExpr("count(*)", "count_if(is_new)").first()
    if not new_count:
        return StageCount(total_count, 0)
    add_shapes = partial(with_shapes, tables=tables, as_of=validation.as_of)
    appended_count = review.add_findings(
        findings.where("is_new"),
        validation.as_of,
        validation.duplicate_scope,
        sessionid,
        add_shapes,
    )
    return StageCount(total_count, appended_count)

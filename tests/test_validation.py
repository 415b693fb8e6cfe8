"""End-to-end validation tests covering findings, written output and recovery from failures."""

import logging
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, udf

from routelint.config import (
    BASE_VERSION,
    DEFAULT_EDIT_VERSION,
    DEFAULT_JOB,
    METRES_PER_MILE,
)
from routelint.editing.selection import edited_routes
from routelint.errors import InputError, SettingError, UnresolvedJobError
from routelint.plans import validation
from routelint.plans.catalogue import check_near_edits, load_checks
from routelint.plans.validation import Validation, validate
from routelint.queries import jobs
from routelint.queries.crosscheck import load_crosscheck_sql
from routelint.review.records import ReviewTable
from routelint.review.shapes import with_shapes
from routelint.sources.outputs import SnapshotTable
from routelint.sources.tables import Tables
from routelint.sources.workspace import get_checkpoint_folder
from tests.support.compare import assert_same_rows, connect, collect_sorted_rows
from tests.support.rows import (
    EDITED_FIELDS,
    OLD_DATE,
    make_check,
    make_edit,
    make_event,
    make_job_tables,
    make_record,
    route,
    shape,
)

ATTRIBUTES_ONLY = Validation(stages=["attributes"])


def query(connection, name):
    return connection.sql(load_crosscheck_sql(name))


def read_review_table(spark, output_dir):
    return ReviewTable(spark, f"{output_dir}/review").read()


@pytest.fixture
def faulty(spark, make_data):
    """Return tables with findings for every stage; route 2's finding already has a review record."""
    routes = [
        route(1, (0, 0), (1, 0), signing="SR", **EDITED_FIELDS),
        route(2, (0, 5), (90, 5), parkway_flag="T", **EDITED_FIELDS),
        route(3, (500, 0), (600, 0), dot_id="000009"),
        route(4, (600, 0), (700, 0), dot_id="000009"),
    ]
    records = [make_record(50, "A10", 2, review_status="fixed")]
    data_dir = make_data(
        milepoint=routes, check_rule=[make_check(1, "V7")], review_record=records
    )
    return Tables(spark, data_dir)


def test_rerun_returns_same_findings_and_appends_nothing(spark, faulty, tmp_path):
    first = validate(faulty, ATTRIBUTES_ONLY, tmp_path)
    second = validate(faulty, ATTRIBUTES_ONLY, tmp_path)
    assert (first.counts, second.counts) == (
        {"attributes": (2, 1)},
        {"attributes": (2, 0)},
    )
    assert_same_rows(first.findings, second.findings)
    [record] = ReviewTable(spark, f"{tmp_path}/review").read(sessionid=7).collect()
    assert (record.rule_id, record.review_status, len(record.shape)) == (
        "A6",
        "open",
        2,
    )
    assert record.record_id > 50


def test_resumed_run_reuses_completed_stages_and_matches_uninterrupted_run(
    spark, faulty, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    settings = Validation(full_network=True)
    baseline = validate(faulty, settings, tmp_path / "unbroken")
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(validation, "check_full_extent", raise_connection_error)
        validate(faulty, settings, tmp_path / "stopped", run_id="audit")
    assert collect_sorted_rows(
        read_review_table(spark, tmp_path / "stopped").select("rule_id")
    ) == [("A6",)]

    monkeypatch.setattr(validation, "attribute_violations", raise_connection_error)
    resumed = validate(faulty, settings, tmp_path / "stopped", run_id="audit")
    assert resumed.counts == {"attributes": (2, 0), "batch": (1, 1), "network": (2, 2)}
    assert_same_rows(resumed.findings, baseline.findings)
    assert_same_rows(
        *(read_review_table(spark, tmp_path / run) for run in ("stopped", "unbroken"))
    )


@pytest.mark.parametrize(("scope", "appended"), [("session", 2), ("store", 0)])
def test_duplicate_scope_controls_deduplication_across_sessions(
    spark, faulty, tmp_path, scope, appended
):
    validate(faulty, ATTRIBUTES_ONLY, tmp_path)
    other_session_df = faulty["reviewer_session"].withColumn("sessionid", lit(8))
    settings = replace(ATTRIBUTES_ONLY, duplicate_scope=scope)
    result = validate(
        faulty.replacing(reviewer_session=other_session_df), settings, tmp_path
    )
    assert result.counts["attributes"].appended == appended


def test_network_stage_reports_findings_without_edits(faulty, tmp_path, caplog):
    no_edit_settings = Validation(
        job=replace(DEFAULT_JOB, started=DEFAULT_JOB.started.replace(month=12))
    )
    with caplog.at_level(logging.WARNING):
        result = validate(faulty, no_edit_settings, tmp_path)
    assert result.counts == {"attributes": (0, 0), "batch": (0, 0), "network": (2, 2)}
    assert "no routes edited" in caplog.text


@pytest.mark.parametrize("table", ["reviewer_session", "db_version"])
def test_job_without_session_or_base_version_is_not_run(
    spark, make_data, tmp_path, table
):
    remaining_rows = make_job_tables()[table][1:]
    data_dir = make_data(
        milepoint=[route(1, signing="SR", **EDITED_FIELDS)], **{table: remaining_rows}
    )
    with pytest.raises(UnresolvedJobError):
        validate(Tables(spark, data_dir), ATTRIBUTES_ONLY, tmp_path)
    assert jobs.attribute_validation_job(spark, data_dir, output_dir=tmp_path).isEmpty()
    assert not list(tmp_path.iterdir())


def test_falls_back_to_edit_version_when_base_is_missing(spark, make_data):
    settings = Validation(version_choice="base-or-edit")
    tables = Tables(spark, make_data())
    assert validation.resolve_job(tables, settings).version_name == BASE_VERSION
    tables = Tables(spark, make_data(db_version=make_job_tables()["db_version"][1:]))
    assert validation.resolve_job(tables, settings).version_name == DEFAULT_EDIT_VERSION


def test_version_name_accepts_listed_and_rejects_unknown_versions(
    spark, make_data, tmp_path
):
    data_dir = make_data(
        milepoint_edit=[make_edit(1, 5, signing="SR", version_name="trial")],
        db_version=[{"version_name": "trial"}],
    )
    tables = Tables(spark, data_dir)
    result = validate(tables, replace(ATTRIBUTES_ONLY, version_name="trial"), tmp_path)
    assert collect_sorted_rows(
        result.findings.select("version_name", "orig_objectid")
    ) == [("trial", 5)]
    with pytest.raises(UnresolvedJobError, match="trail"):
        validate(tables, replace(ATTRIBUTES_ONLY, version_name="trail"), tmp_path)


def test_strict_mode_raises_on_unknown_roadway_type(spark, make_data, tmp_path):
    tables = Tables(
        spark, make_data(milepoint=[route(3, roadway_type=4, **EDITED_FIELDS)])
    )
    with pytest.raises(InputError, match="route 3"):
        validate(tables, replace(ATTRIBUTES_ONLY, strict=True), tmp_path)
    assert not list(tmp_path.iterdir())


def test_completed_run_removes_stage_checkpoints(spark, faulty, tmp_path):
    checkpoint_dir = Path(urlparse(get_checkpoint_folder(spark)).path, "routelint")
    existing_run_dirs = set(checkpoint_dir.glob("run-*"))
    assert validate(faulty, ATTRIBUTES_ONLY, tmp_path).findings.count() == 2
    assert set(checkpoint_dir.glob("run-*")) == existing_run_dirs


def test_user_defined_and_built_in_rules_run_near_edits(spark, make_data, tmp_path):
    data_dir = make_data(
        milepoint=[
            route(1, (0, 0), (1, 0), **EDITED_FIELDS),
            route(2, (0, 5), (45, 5), (90, 5)),
            route(3, (0, 500), (45, 500), (90, 500)),
        ],
        route_event=[make_event(8, 2, 0.0, 0.01), make_event(9, 3, 0.0, 0.01)],
        check_rule=[
            make_check(1, "V7"),
            make_check(2, "U1", where_clause="objectid > 1"),
            make_check(3, "U2", check_kind="max_vertices", threshold=2.0),
            make_check(4, "U3", "functional_class", where_clause="event_value = 1"),
            make_check(5, "U4", where_clause="no_such_column"),
        ],
    )
    jobs.batch_checks_on_edits_job(spark, data_dir, output_dir=tmp_path)
    columns = "rule_id", "orig_objectid", "sessionid", "size(shape)"
    records = collect_sorted_rows(
        read_review_table(spark, tmp_path).selectExpr(*columns)
    )
    assert records == [
        ("U1", 2, 7, 3),
        ("U2", 2, 7, 3),
        ("U3", 8, 7, 2),
        ("V7", 1, 7, 2),
    ]


def test_two_hop_neighbours_are_included_regardless_of_segment_length(spark, make_data):
    # Routes 2 and 4 pass near the edited route without touching it, and meet routes 3 and 5 far from it.
    routes = [
        route(1, (0, 0), (50, 0), **EDITED_FIELDS),
        route(2, (0, 5), (1e9, 5)),
        route(3, (9e8, 5), (9e8, 60)),
        route(4, (0, -5), (0, -9000)),
        route(5, (-1e9, -9000), (1e9, -9000)),
    ]
    tables = Tables(
        spark, make_data(milepoint=routes, check_rule=[make_check(1, "T7")])
    )
    findings_df = validation.stage_findings(tables, Validation(), "batch")
    assert collect_sorted_rows(findings_df.select("orig_objectid")) == [(1,)]


def with_counted_scans(tables, tracked_id):
    """Return instrumented tables and an accumulator counting reads of the route with the given objectid."""
    scan_count = tables.spark.sparkContext.accumulator(0)
    count_udf = udf(
        lambda objectid: scan_count.add(int(objectid == tracked_id)) or True, "boolean"
    )
    routes_df = tables["milepoint"].where(count_udf.asNondeterministic()("objectid"))
    return tables.replacing(milepoint=routes_df), scan_count


def count_route_scans(tables, settings, check_count):
    """Return how many times the first `check_count` catalogue checks read route 2."""
    checks_df = tables["check_rule"].orderBy("check_id").limit(check_count)
    instrumented_tables, scan_count = with_counted_scans(
        tables.replacing(check_rule=checks_df), 2
    )
    validation.stage_findings(instrumented_tables, settings, "batch").collect()
    return scan_count.value


@pytest.mark.parametrize(
    ("settings", "most"),
    [(Validation(), 11), (Validation(stages=["batch"], full_network=True), 9)],
)
def test_route_scans_per_run_are_bounded(spark, small_dir, tmp_path, settings, most):
    tables = Tables(spark, small_dir)
    instrumented_tables, scan_count = with_counted_scans(
        tables, tables["milepoint"].first().objectid
    )
    assert validate(instrumented_tables, settings, tmp_path).counts["batch"].appended
    assert 0 < scan_count.value <= most


def test_subset_near_edits_contains_all_shapes_for_findings(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    settings = Validation()
    edited_df = edited_routes(tables["milepoint"], settings.job)
    checks = load_checks(tables, "main", [])
    findings_df, subset_tables = check_near_edits(
        tables, checks, settings.as_of, edited_df
    )
    subset_rows, full_rows = (
        collect_sorted_rows(
            with_shapes(findings_df, source, settings.as_of).selectExpr(
                "string(struct(*))"
            )
        )
        for source in (subset_tables, tables)
    )
    assert subset_rows and subset_rows == full_rows


def test_route_scans_near_edits_do_not_grow_with_rule_count(spark, make_data):
    routes = [
        route(1, (0, 0), (50, 0), **EDITED_FIELDS),
        route(2, (9000, 0), (9050, 0)),
    ]
    checks = [
        make_check(check_id, rule_id)
        for check_id, rule_id in enumerate(["V7", "T3", "T6", "T7"])
    ]
    checks += [make_check(8, "T5", "calibration_point"), make_check(9, "E4", "lanes_p")]
    tables = Tables(spark, make_data(milepoint=routes, check_rule=checks))
    settings = Validation()
    assert (
        count_route_scans(tables, settings, 1)
        == count_route_scans(tables, settings, len(checks))
        <= 6
    )


def test_review_records_include_shape_for_each_feature_type(spark, make_data, tmp_path):
    mile = METRES_PER_MILE
    data_dir = make_data(
        milepoint=[route(1, (0, 0), (mile, 0), (mile, mile))],
        centerline=[{"objectid": 1, "shape": shape((5, 5))}],
        calibration_point=[{"objectid": 1, "x": 3.0, "y": 4.0}],
        route_event=[
            make_event(5, 1, 0.0, 1.0),
            make_event(6, 1, 0.5, 1.5),
            make_event(7, 99, 0.0, 1.0),
            make_event(8, 1, None, 9.0),
        ],
        check_rule=[
            make_check(1, "V1", "centerline"),
            make_check(2, "B3", "calibration_point"),
            *(
                make_check(number + 2, f"E{number}", "functional_class")
                for number in (1, 2, 3, 4)
            ),
        ],
    )
    jobs.batch_checks_full_job(spark, data_dir, output_dir=tmp_path)
    shapes_by_rule = {
        row.rule_id: row.shape and [(vertex.x, vertex.y) for vertex in row.shape]
        for row in read_review_table(spark, tmp_path).collect()
    }
    assert shapes_by_rule == {
        "V1": [(5, 5)],
        "B3": [(3, 4)],
        "E1": None,
        "E2": [(0, 0), (mile, 0), (mile, mile)],
        "E3": [(mile / 2, 0), (mile, 0), (mile, mile / 2)],
        "E4": [(0, 0), (mile, 0), (mile, mile)],
    }


def test_shape_of_event_with_invalid_measures_is_clipped_to_route(
    spark, make_data, tmp_path
):
    data_dir = make_data(
        milepoint=[route(1, (0, 0), (METRES_PER_MILE, 0))],
        route_event=[
            make_event(5, 1, 0.75, 9.0),
            make_event(6, 1, 0.5, 0.25),
            make_event(7, 1, 2.0, 3.0),
        ],
        check_rule=[make_check(1, "E2", "functional_class")],
    )
    jobs.batch_checks_full_job(spark, data_dir, output_dir=tmp_path)
    shape_measures = collect_sorted_rows(
        read_review_table(spark, tmp_path).select("orig_objectid", "shape.m")
    )
    assert shape_measures == [(5, [0.75, 1.0]), (6, [0.25, 0.5]), (7, [0.0, 1.0])]


def test_topology_rules_reuse_route_segments(spark, make_data):
    routes = [route(1, (0, 0), (50, 0)), route(2, (9000, 0), (9050, 0))]
    checks = [
        make_check(1, "T3"),
        make_check(2, "T4"),
        make_check(3, "T5", "calibration_point"),
    ]
    tables = Tables(spark, make_data(milepoint=routes, check_rule=checks))
    settings = Validation(full_network=True)
    assert (
        count_route_scans(tables, settings, 1)
        == count_route_scans(tables, settings, len(checks))
        <= 3
    )


def test_validate_all_edit_jobs_partitions_by_session_and_lists_unresolved(
    spark, make_data, tmp_path
):
    job = {
        "owned_by": DEFAULT_JOB.owner,
        "started_date": OLD_DATE,
        "version_choice": "base",
    }
    data_dir = make_data(
        milepoint=[route(1, signing="SR", **EDITED_FIELDS)],
        edit_job=[job | {"job_id": DEFAULT_JOB.job_id}, job | {"job_id": "1"}],
    )
    for _ in range(2):
        assert (
            jobs.validate_all_edit_jobs(spark, data_dir, output_dir=tmp_path).count()
            == 1
        )
    assert collect_sorted_rows(
        read_review_table(spark, tmp_path).select("sessionid", "rule_id")
    ) == [(7, "A6")]
    assert len(list(tmp_path.glob("review/*/session_bucket=7"))) == 1
    unresolved_df = SnapshotTable(spark, tmp_path / "unresolved_jobs").read()
    assert collect_sorted_rows(unresolved_df.select("job_id", "matched_as")) == [
        ("1", "missing")
    ]


@pytest.mark.parametrize(
    "setting", [{"full_network": "false"}, {"stages": []}, {"stages": ["x"]}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(SettingError):
        Validation(**setting)

"""Test the physical plan properties that determine how queries scale."""

import re
from unittest.mock import Mock

import pytest

from routelint import queries
from routelint.config import DEFAULT_JOB
from routelint.editing import selection
from routelint.operators.measures import locate_measures
from routelint.session import overridden, run_concurrently
from routelint.sources.tables import Tables, read_table
from routelint.sources.workspace import materialize
from routelint.tuning import HASHED_ROWS
from tests.support.parallel import started_cases
from tests.support.plans import (
    assert_equi_joins_only,
    inspected_writes,
    get_physical_plan,
)
from tests.support.rows import EDITED_FIELDS, route, write_tables

QUERIES = queries.by_name()

NARROW_QUERIES = [
    "calibration_measure_violations",
    "closed_paths",
    "cutbacks",
    "date_violations",
    "duplicate_vertices",
    "identifier_violations",
    "invalid_geometries",
    "multipart_centerlines",
    "non_linear_segments",
    "non_monotonic_measures",
    "roadway_type_violations",
    "route_measure_violations",
    "short_routes",
]

# Expected row counts for queries that return rows even on empty input.
FIXED_ROWS = {"violation_summary": 1, "estimate_violation_rates": 5}


@pytest.mark.parametrize("name", NARROW_QUERIES)
def test_per_feature_checks_avoid_shuffles_and_python_udfs(spark, small_dir, name):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(QUERIES[name](spark, small_dir))
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(QUERIES["identifier_violations"](spark, small_dir))
    assert "LessThanOrEqual(from_date" in plan and "shape" not in plan
    edited = selection.edited_routes(
        read_table(spark, small_dir, "milepoint"), DEFAULT_JOB
    )
    assert "In(edited_by, [EDITOR4,editor4@SVC])" in get_physical_plan(edited)
    plan = get_physical_plan(QUERIES["route_measure_violations"](spark, small_dir))
    assert "shape:array<struct<path_no:int,m:double>>" in plan


def test_null_shape_routes_above_row_limit_are_not_broadcast(spark, make_data):
    tables = Tables(
        spark, make_data(milepoint=[route(n, shape=None) for n in range(11)])
    )
    with overridden(
        spark, {HASHED_ROWS.key: 10, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        plan = get_physical_plan(
            locate_measures(tables["route_event"], tables["milepoint"])
        )
    assert "Broadcast" not in plan


def test_routes_predating_all_editor_jobs_are_filtered_before_join(
    spark, make_data, monkeypatch
):
    job = {
        "job_id": "1",
        "owned_by": DEFAULT_JOB.owner,
        "started_date": DEFAULT_JOB.started,
    }
    routes = [route(1, **EDITED_FIELDS), route(2, edited_by=EDITED_FIELDS["edited_by"])]
    tables = Tables(spark, make_data(milepoint=routes, edit_job=[job]))
    monkeypatch.setattr(selection, "salted_join", mock_join := Mock())
    selection.join_jobs_to_edited_routes(tables["milepoint"], tables["edit_job"])
    assert [row.objectid for row in mock_join.call_args.args[0].collect()] == [1]


def test_write_inspection_detects_cross_join_in_every_thread(spark):
    def write_cross_join():
        with pytest.raises(AssertionError):
            materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))

    with inspected_writes():
        assert len(list(run_concurrently(spark, [write_cross_join] * 20))) == 20


@pytest.fixture(scope="module")
def rows_from_nothing(request, spark, tmp_path_factory):
    """Run queries on empty tables, inspecting the plan of every table they write."""
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))

    def run_query(name):
        result = QUERIES[name](spark, empty_dir)
        assert_equi_joins_only(result)
        return result.collect()

    with inspected_writes(), started_cases(request, run_query) as results:
        yield results


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables_and_uses_only_equi_joins(rows_from_nothing, name):
    assert len(rows_from_nothing(name=name)) == FIXED_ROWS.get(name, 0)

"""Test validation of a named version with both user-defined and built-in checks."""

import pytest

from routelint.config import DEFAULT_EDIT_VERSION
from routelint.queries import jobs
from routelint.review.records import ReviewTable
from routelint.sources.outputs import SnapshotTable
from tests.support.compare import connect, collect_sorted_rows
from tests.support.rows import make_check, make_edit, make_event, make_record, route


def make_user_check(check_id, rule_id, clause, **overrides):
    return make_check(
        check_id, rule_id, catalog_name="custom", where_clause=clause, **overrides
    )


def test_finding_uses_metadata_from_first_matching_check(spark, make_data, tmp_path):
    # The version moves route 1 away from route 3 and next to route 2, and makes it too short.
    data_dir = make_data(
        milepoint=[route(n, (0, y), (90, y)) for n, y in [(1, 495), (2, 5), (3, 500)]],
        milepoint_edit=[make_edit(1, 1, (0, 0), (1, 0))],
        check_rule=[
            make_check(1, "V7"),
            make_user_check(2, "V7", "true"),
            make_user_check(3, "U1", "objectid = 2", severity=None),
            make_user_check(4, "U1", "true"),
            make_user_check(5, "T7", None),
            make_user_check(6, "U2", "no_such_column"),
        ],
        review_record=[
            make_record(1, "U1", 1, version_name=DEFAULT_EDIT_VERSION),
            make_record(2, "U1", 2),
        ],
    )
    for _ in range(2):
        findings = jobs.user_rules_version_job(spark, data_dir, output_dir=tmp_path)
    columns = "rule_id", "orig_objectid", "check_title", "severity", "is_new"
    assert collect_sorted_rows(findings.select(*columns)) == [
        ("U1", 1, "Check 4", 5, False),
        ("U1", 2, "Check 3", None, True),
        ("V7", 1, "Check 1", 5, True),
        ("V7", 2, "Check 2", 5, True),
    ]
    records = ReviewTable(spark, tmp_path / "review").read()
    assert (
        collect_sorted_rows(records.selectExpr("sessionid", "size(shape)"))
        == [(7, 2)] * 3
    )
    unusable = (
        SnapshotTable(spark, tmp_path / "unusable_checks").read().where("reason <> ''")
    )
    assert collect_sorted_rows(unusable.select("check_id")) == [(5,), (6,)]


def test_user_check_with_gap_rule_id_uses_event_shape(spark, make_data, tmp_path):
    data_dir = make_data(
        milepoint_edit=[make_edit(1, 1, (0, 0), (900, 0))],
        route_event=[make_event(8, 1, 0.125, 0.25, layer="lanes_p")],
        check_rule=[make_user_check(1, "E4", "true", origin_table="lanes_p")],
    )
    jobs.user_rules_version_job(spark, data_dir, stages=["batch"], output_dir=tmp_path)
    records = ReviewTable(spark, tmp_path / "review").read()
    assert collect_sorted_rows(records.select("orig_objectid", "shape.m")) == [
        (8, [0.125, 0.25])
    ]


@pytest.mark.parametrize("name", [DEFAULT_EDIT_VERSION.lower(), ""])
def test_version_name_must_match_exactly(spark, make_data, name):
    data_dir = make_data(milepoint_edit=[make_edit(1, 1, signing="SR")])
    assert jobs.user_rules_version_job(spark, data_dir, version_name=name).isEmpty()

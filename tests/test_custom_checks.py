"""Tests for user-defined checks from the catalogue."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pytest

from routelint.plans.catalogue import load_catalogue
from routelint.plans.custom import CHECKS_PER_SCAN, evaluate
from routelint.queries.crosscheck import load_crosscheck_sql
from routelint.queries.jobs import custom_geometry_checks_job, custom_sql_checks_job
from routelint.review.records import ReviewTable
from routelint.sources.outputs import SnapshotTable
from routelint.sources.schemas import FEATURE_TABLES
from routelint.sources.tables import Tables
from tests.support.compare import assert_same_rows, connect, collect_sorted_rows
from tests.support.rows import make_check, make_event, route, shape


def make_custom_check(check_id, table="milepoint", **overrides):
    return (
        make_check(check_id, f"U{check_id}", table, catalog_name="custom") | overrides
    )


def read_invalid_check_ids(spark, output_dir):
    report_df = SnapshotTable(spark, output_dir / "unusable_checks").read()
    return {row.check_id for row in report_df.collect() if row.reason}


def test_sql_checks_match_duckdb(spark, medium_dir):
    connection, expected = connect(medium_dir), []
    checks = connection.sql(
        "SELECT check_id, origin_table, where_clause FROM check_rule WHERE where_clause IS NOT NULL"
    )
    for check_id, origin_table, clause in checks.fetchall():
        layer_subquery = f"(FROM route_event WHERE layer = '{origin_table}')"
        source = origin_table if origin_table in FEATURE_TABLES else layer_subquery
        try:
            matches = connection.sql(
                f"SELECT {check_id}, objectid FROM {source} WHERE {clause}"
            )
        except (duckdb.ParserException, duckdb.BinderException):
            continue
        expected += matches.fetchall()
    findings_df = custom_sql_checks_job(spark, medium_dir)
    assert_same_rows(findings_df.select("check_id", "orig_objectid"), expected)


def test_geometry_checks_match_reference_sql(spark, medium_dir):
    connection = connect(medium_dir)
    for table in ("drawn_lines", "line_segments"):
        connection.sql(load_crosscheck_sql(table)).create(f"all_{table}")
    expected = connection.sql("""
        WITH measured AS (
            SELECT l.origin_table, l.objectid, max(len(shape)) AS vertices,
                coalesce(sum(a.length_m), 0) AS length_m, min(a.length_m) AS spacing_m,
                max(-(a.dx * b.dx + a.dy * b.dy) / nullif(a.length_m * b.length_m, 0)) AS cosine
            FROM all_drawn_lines AS l
                LEFT JOIN all_line_segments AS a USING (origin_table, objectid)
                LEFT JOIN all_line_segments AS b ON (b.origin_table, b.objectid, b.vertex_no)
                    = (a.origin_table, a.objectid, a.vertex_no + 1)
            GROUP BY ALL HAVING vertices > 0)
        SELECT check_id, rule_id, origin_table, objectid, severity
        FROM check_rule JOIN measured USING (origin_table)
        WHERE CASE check_kind
            WHEN 'max_vertices' THEN vertices > threshold
            WHEN 'min_length' THEN length_m <= threshold
            WHEN 'min_spacing' THEN spacing_m <= threshold
            WHEN 'min_angle' THEN cosine > cos(radians(threshold)) END""")
    assert_same_rows(custom_geometry_checks_job(spark, medium_dir), expected)


def test_invalid_clauses_are_reported_without_blocking_valid_checks(
    spark, make_data, tmp_path
):
    invalid_clauses = [
        None,
        "",
        "signing = AND (",
        "surface = 2",
        "objectid = 1) OR (objectid = 2",
        "objectid = 1 oops",
        "count(*) > 0",
        "objectid + 1",
        "signing RLIKE '('",
        r"edited_by LIKE 'SVC\\Editor%'",
        "date_format(from_date, 'YYYY') = '2010'",
        "IF(objectid = 2, raise_error('made up'), true)",
    ]
    valid_checks = [
        make_custom_check(100, where_clause="SIGNING = 'SR' -- not 'sr'"),
        make_custom_check(
            101, where_clause="to_date = TIMESTAMP '2014-03-09 02:30:00'"
        ),
        make_custom_check(102, "lanes_p", where_clause="event_value > 0"),
        make_custom_check(
            103, where_clause="\"signing\" IN ('SR', '\"')", rule_id="U100"
        ),
    ]
    data_dir = make_data(
        milepoint=[
            route(1, signing="SR", to_date=datetime(2014, 3, 9, 3, 30)),
            route(2, signing="sr", to_date=datetime(2014, 3, 9, 2, 30)),
        ],
        route_event=[
            make_event(8, 1, 0.0, 1.0),
            make_event(9, 1, 0.0, 1.0, layer="lanes_p"),
        ],
        check_rule=[
            *valid_checks,
            *(
                make_custom_check(n, where_clause=clause)
                for n, clause in enumerate(invalid_clauses)
            ),
        ],
    )
    findings_df = custom_sql_checks_job(spark, data_dir, output_dir=tmp_path)
    flagged_rows = collect_sorted_rows(findings_df.select("check_id", "orig_objectid"))
    assert flagged_rows == [(100, 1), (101, 2), (102, 9), (103, 1)]
    assert read_invalid_check_ids(spark, tmp_path) == set(range(len(invalid_clauses)))
    assert ReviewTable(spark, tmp_path / "review").read().count() == 3


def test_invalid_value_evaluates_to_null_without_affecting_other_rows(spark, make_data):
    data_dir = make_data(
        milepoint=[route(1, county_order="x"), route(2, county_order="30")],
        check_rule=[
            make_custom_check(1, where_clause="CAST(county_order AS INT) > 28"),
            make_custom_check(2, where_clause="1 / (objectid - 1) > 0"),
        ],
    )
    findings_df = custom_sql_checks_job(spark, data_dir)
    assert collect_sorted_rows(findings_df.select("check_id", "orig_objectid")) == [
        (1, 2),
        (2, 2),
    ]


def test_unreadable_file_raises_instead_of_marking_check_invalid(spark, make_data):
    data_dir = make_data(
        milepoint=[route(1)],
        check_rule=[make_custom_check(1, where_clause="objectid = 1")],
    )
    tables = Tables(spark, data_dir)
    assert tables["milepoint"].count() == 1
    # Deliberately corrupt the Parquet file.
    Path(data_dir, "milepoint.parquet").write_bytes(b"\0" * 10_000)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        evaluate(tables, load_catalogue(tables, "custom"))


def test_large_catalogue_is_loaded_and_evaluated_in_batches(spark, make_data):
    checks = [
        make_custom_check(check_id, where_clause=f"objectid = {check_id}")
        for check_id in range(10_001)
    ]
    routes = [route(1), route(CHECKS_PER_SCAN)]
    tables = Tables(spark, make_data(milepoint=routes, check_rule=checks))
    catalogue = load_catalogue(tables, "custom")
    findings_df, _ = evaluate(tables, catalogue[: CHECKS_PER_SCAN + 1])
    assert len(catalogue) == len(checks)
    assert collect_sorted_rows(findings_df.select("check_id")) == [
        (1,),
        (CHECKS_PER_SCAN,),
    ]


def test_geometry_thresholds_at_boundary_values(spark, make_data, tmp_path):
    right_angle = shape((0, 0), (3, 0), (3, 4))
    data_dir = make_data(
        centerline=[
            {"objectid": 1, "shape": right_angle},
            {"objectid": 2, "shape": []},
        ],
        check_rule=[
            make_custom_check(
                1, "centerline", check_kind="max_vertices", threshold=3.0
            ),
            make_custom_check(
                2, "centerline", check_kind="max_vertices", threshold=-1.0
            ),
            make_custom_check(3, "centerline", check_kind="min_length", threshold=7.0),
            make_custom_check(4, "centerline", check_kind="min_spacing", threshold=4.0),
            make_custom_check(5, "centerline", check_kind="min_angle", threshold=90.0),
            make_custom_check(
                6, "centerline", check_kind="min_angle", threshold=math.nan
            ),
            make_custom_check(
                7, "calibration_point", check_kind="min_length", threshold=1.0
            ),
            make_custom_check(8, "centerline", check_kind="max_width", threshold=1.0),
        ],
    )
    findings_df = custom_geometry_checks_job(spark, data_dir, output_dir=tmp_path)
    assert collect_sorted_rows(findings_df.select("check_id", "orig_objectid")) == [
        (2, 1),
        (3, 1),
        (4, 1),
    ]
    assert read_invalid_check_ids(spark, tmp_path) == {6, 7, 8}

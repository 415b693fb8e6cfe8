"""Test shuffle contents and partition skew on synthetic tables too large to broadcast."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from routelint import tuning
from routelint.checks.events import invalid_measures, orphan_events
from routelint.config import AS_OF
from routelint.editing.areas import build_validation_scope
from routelint.operators import grid
from routelint.operators.measures import extract_event_shapes
from routelint.plans import validation
from routelint.queries import streams
from routelint.review.shapes import with_shapes
from routelint.session import overridden
from routelint.sources.tables import Tables
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_physical_plan
from tests.support.rows import EDITED_FIELDS, make_check, make_event, route

LARGE_DATA_SETTINGS = {
    tuning.HASHED_ROWS.key: 4,
    tuning.SLICE_ROWS.key: 16,
    tuning.CELL_SEGMENTS.key: 32,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def large_tables(spark, make_data):
    """Yield a factory for tables treated as too large to broadcast during the test."""
    with overridden(spark, LARGE_DATA_SETTINGS):
        yield lambda **tables: Tables(spark, make_data(**tables))


@pytest.fixture
def shape_shufflers(monkeypatch):
    """Record the columns of every written table whose plan shuffles the shape column."""
    recorded_columns = []
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer, path):
        if re.search(r"\) Exchange\nInput .*\bshape#", get_physical_plan(writer._df)):
            recorded_columns.append(writer._df.columns)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", inspect_and_write)
    return recorded_columns


def make_isolated_routes(objectids, **overrides):
    return [route(n, (0, 1000 * n), (2000, 1000 * n), **overrides) for n in objectids]


def test_validation_scope_for_many_edits_does_not_shuffle_shapes(
    large_tables, shape_shufflers
):
    tables = large_tables(milepoint=make_isolated_routes(range(20)))
    build_validation_scope(tables, tables["milepoint"].where("objectid < 10"), 5)
    assert shape_shufflers == []


def test_findings_are_exact_when_area_prefilters_are_saturated(large_tables):
    custom = {"catalog_name": "custom", "where_clause": "objectid >= 0"}
    checks = [
        make_check(1, "T7"),
        make_check(2, "E2", "functional_class"),
        make_check(3, "E4", "lanes_p"),
    ]
    checks += [
        make_check(4, "U1", **custom),
        make_check(5, "U2", "functional_class", **custom),
    ]
    routes = [route(n, (0, 1000 * n), (20, 1000 * n)) for n in range(130)]
    tables = large_tables(
        milepoint=[row | EDITED_FIELDS for row in routes[:100]] + routes[100:],
        route_event=[make_event(n, n, 1.0, 0.0) for n in range(160)],
        check_rule=[*checks, make_check(6, "E1", "functional_class")],
    )
    settings = validation.Validation(user_catalogues=["custom"])
    findings = validation.stage_findings(tables, settings, "batch")
    expected = [(check["rule_id"], n) for check in checks for n in range(100)]
    assert sorted(
        collect_sorted_rows(findings.select("rule_id", "orig_objectid"))
    ) == sorted(expected)


def test_large_side_is_prefiltered_when_small_side_exceeds_broadcast_limit(spark):
    large, small = (
        grid.SegmentSet(
            spark.range(num_cells).toDF("cell"), (), num_cells, 1, frozenset(), 0, False
        )
        for num_cells in (40_000, 1_200)
    )
    with overridden(spark, {tuning.HASHED_ROWS.key: 100}):
        shuffled = grid._plan_by_size(large.rows, small.rows, large, small, "semi").left
    assert shuffled.where("cell < 1200").count() == 1_200
    assert shuffled.count() < 10_000


def test_assigning_record_ids_does_not_shuffle_shapes(
    spark, make_data, tmp_path, shape_shufflers
):
    tables = Tables(
        spark,
        make_data(milepoint=make_isolated_routes([1], signing="SR", **EDITED_FIELDS)),
    )
    validation.validate(tables, validation.Validation(stages=["attributes"]), tmp_path)
    assert shape_shufflers == []
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/review").select("shape.x")
    ) == [([0, 2000],)]


def test_routes_of_many_flagged_events_are_filtered_without_shuffle(
    large_tables, shape_shufflers
):
    tables = large_tables(milepoint=make_isolated_routes(range(40)))
    findings = tables["milepoint"].selectExpr(
        "'U1' AS rule_id",
        "explode(array('milepoint', 'lanes_p')) AS origin_table",
        "objectid AS orig_objectid",
        "route_id",
        "0D AS from_measure",
        "1D AS to_measure",
    )
    result = with_shapes(findings.where("orig_objectid < 10"), tables, AS_OF)
    assert ["route_id", "objectid", "shape"] not in shape_shufflers
    y_coordinates = sorted(
        collect_sorted_rows(result.selectExpr("orig_objectid", "shape[0].y"))
    )
    assert y_coordinates == sorted([(n, 1000 * n) for n in range(10)] * 2)


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    ("rule", "route_id"), [(invalid_measures, "000000001"), (orphan_events, None)]
)
def test_event_checks_spread_skewed_route_across_partitions(
    large_tables, rule, route_id
):
    events = [make_event(n, 1, 0.0, 9.0, route_id=route_id) for n in range(400)]
    tables = large_tables(milepoint=make_isolated_routes(range(10)), route_event=events)
    counts = count_rows_per_partition(
        rule(tables["route_event"], tables["milepoint"], AS_OF)
    )
    assert sum(counts) == 400 and max(counts) < 200


def test_stream_writes_each_event_of_skewed_route_exactly_once(
    spark, large_tables, tmp_path
):
    events = [make_event(n, 1, 0.0, 9.0 if n < 100 else 1.0) for n in range(400)]
    tables = large_tables(milepoint=make_isolated_routes(range(10)), route_event=events)
    rejected = streams.stream_event_checks(spark, tables.data_dir, output_dir=tmp_path)
    accepted = spark.read.parquet(f"{tmp_path}/accepted")
    assert sorted(row.objectid for row in rejected.collect()) == list(range(100))
    assert sorted(row.objectid for row in accepted.collect()) == list(range(100, 400))
    assert max(count_rows_per_partition(accepted)) < 200


def test_flagged_event_shapes_are_spread_across_partitions(large_tables):
    events = [make_event(n, n % 40, 0.0, 1.0) for n in range(400)]
    tables = large_tables(milepoint=make_isolated_routes(range(40)), route_event=events)
    findings = tables["route_event"].selectExpr(
        "*", "'E3' AS rule_id", "layer AS origin_table"
    )
    counts = count_rows_per_partition(
        with_shapes(findings, tables, AS_OF).where("shape[1].m = 1")
    )
    assert sum(counts) == 400 and max(counts) < 300


def test_extract_event_shapes_spreads_skewed_route_across_partitions(large_tables):
    events = [make_event(n, 1, 0.0, 1.0) for n in range(400)]
    tables = large_tables(milepoint=make_isolated_routes(range(10)), route_event=events)
    event_shapes = extract_event_shapes(tables["route_event"], tables["milepoint"])
    counts = count_rows_per_partition(event_shapes.where("shape[1].m = 1"))
    assert sum(counts) == 400 and max(counts) < 200

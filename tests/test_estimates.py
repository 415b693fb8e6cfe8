"""Test that approximate results stay within their stated error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from routelint.config import AS_OF
from routelint.queries import reports, review
from routelint.queries.crosscheck import load_crosscheck_sql
from routelint.queries.geometry import simplify_dense_routes
from routelint.reports.quality import estimate_rates, compute_sampling_rate
from routelint.sources.outputs import SnapshotTable
from routelint.sources.workspace import materialize
from tests.support.compare import connect, collect_sorted_rows
from tests.support.plane import douglas_peucker
from tests.support.rows import route, shape


def test_flagged_feature_counts(spark, medium_dir):
    exact = connect(medium_dir).sql("""
        SELECT origin_table, coalesce(month, 'ALL'), count(*), count(DISTINCT orig_objectid)
        FROM (SELECT *, strftime(created_at, '%Y-%m') AS month FROM review_record)
        GROUP BY origin_table, ROLLUP (month)""")
    estimates = collect_sorted_rows(review.approx_flagged_features(spark, medium_dir))
    for estimate, expected in zip(estimates, collect_sorted_rows(exact), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3] == pytest.approx(expected[3], rel=0.05, abs=2)


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_segment_length_percentiles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    lengths = defaultdict(list)
    exact = connect(data_dir).sql(f"""
        SELECT roadway_type, length_m FROM ({load_crosscheck_sql("route_segments")})
        JOIN milepoint USING (objectid) ORDER BY length_m""")
    for roadway_type, length in exact.fetchall():
        lengths[roadway_type].append(length)
    estimates = collect_sorted_rows(reports.approx_segment_lengths(spark, data_dir))
    assert len(estimates) == 7 * len(lengths)
    for roadway_type, percentile, count, length in estimates:
        ordered = lengths[roadway_type]
        low = count * (percentile - 0.5) / 100
        high = count * (percentile + 0.5) / 100
        assert count == len(ordered)
        assert (
            ordered[max(int(low) - 1, 0)]
            <= length
            <= ordered[min(math.ceil(high), count - 1)]
        )


def test_sampled_violation_rate_is_within_error_bound(spark):
    # Two of every four routes touch, so half are isolated, which maximises sampling variance.
    total = 120_000
    vertex = "named_struct('path_no', 0, 'x', double(x), 'y', 0D, 'm', 0D, 'seg_type', 'line')"
    endpoints = "array(100 * id, 100 * id + IF(id % 4 = 0, 100, 50))"
    routes = spark.range(total).selectExpr(
        "id AS objectid",
        "string(id) AS route_id",
        "1 AS roadway_type",
        *(f"CAST(NULL AS TIMESTAMP_NTZ) AS {prefix}_date" for prefix in ("from", "to")),
        f"transform({endpoints}, x -> {vertex}) AS shape",
    )
    assert compute_sampling_rate(total, 0.005) < 0.6
    isolated = (
        estimate_rates(materialize(routes), AS_OF, 0.005)
        .where("rule_id = 'T7'")
        .first()
    )
    assert 0 < abs(isolated.estimated_share - 0.5) <= 0.005


def test_simplify_dense_routes_matches_douglas_peucker_per_path(
    spark, make_data, tmp_path
):
    random_walk = (
        np.random.default_rng(3).normal(size=(1400, 2)).cumsum(axis=0).tolist()
    )
    loop = [
        (30 * math.cos(angle), 20 * math.sin(angle))
        for angle in np.geomspace(0.1, 6.38, 200)
    ]
    paths = [random_walk, [(5.0, 5.0)], [*loop, loop[0]]]
    vertices = [
        v
        for path_no, path in zip((0, None, 0), paths)
        for v in shape(*path, path_no=path_no)
    ]
    routes = [
        route(1, shape=vertices),
        route(2, shape=[*vertices, None]),
        route(3, shape=vertices[:1500]),
    ]
    result = simplify_dense_routes(
        spark, make_data(milepoint=routes), output_dir=tmp_path
    )
    starts = (1, 1401, 1402)
    retained = [
        start + i
        for start, path in zip(starts, paths)
        for i in douglas_peucker(path, 1)
    ]
    assert collect_sorted_rows(result) == [(1, "000000001", len(vertices), retained)]
    proposal = SnapshotTable(spark, tmp_path / "proposals").read().first()
    assert [vertex.asDict() for vertex in proposal.shape] == [
        vertices[n - 1] for n in retained
    ]

"""Test the distributed operators on skewed and extreme inputs that break naive implementations."""

import random

import pytest

from routelint import tuning
from routelint.operators.graph import (
    connected_components,
    nearest_sources,
    walk_to_roots,
)
from routelint.operators.grid import SegmentSet, join_near
from routelint.operators.joins import lookup_join, salted_join
from routelint.operators.lines import LineSet, find_proximity_links
from routelint.operators.ordered import OrderedGroups
from routelint.session import overridden
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_physical_plan


def test_skewed_group_is_sliced_with_correct_running_aggregates(spark):
    key_expr = "IF(id < 20000, NULL, id div 10) AS key"
    df = spark.range(60_000).selectExpr(key_expr, "0 AS tie", "id")
    with overridden(spark, {tuning.SLICE_ROWS.key: 500}):
        groups = OrderedGroups.of(df, ["key"], ["tie", "id"])
    ranked = groups.preceding(before=("sum", "1"), previous=("max", "id")).rows
    assert ranked.groupBy("key", "slice").count().where("count > 5000").isEmpty()
    correct_counts = ranked.where("before <=> nullif(id - coalesce(key * 10, 0), 0)")
    assert (
        correct_counts.where("previous <=> IF(before IS NULL, NULL, id - 1)").count()
        == 60_000
    )


def test_lookup_join_between_aggregations_uses_aqe_skew_join(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
    }
    df = spark.range(0, 200_000, 1, 16).selectExpr(
        "IF(id < 100000, 0, id div 50) AS key", "id"
    )
    with overridden(spark, settings):
        joined = lookup_join(df, df.groupBy("key").count(), ["key"])
        totals = joined.groupBy("key").sum("id", "count")
        totals.collect()
    assert "skew=true" in get_physical_plan(totals)


def test_salted_join_distributes_key_skewed_on_both_sides(spark):
    key_expr = "IF(id < 0, 0, id) AS key"
    large_df = spark.range(-9999, 100).selectExpr(key_expr, "id AS left_id")
    small_df = spark.range(-49, 10).selectExpr(key_expr, "id AS right_id")
    pairs = salted_join(large_df, small_df, "key").selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        count for _, count in collect_sorted_rows(pairs.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 10_000 * 50 + 9
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_duplicate_lines_and_shared_vertex_avoid_pair_explosion(spark):
    lines = spark.range(40_000).selectExpr(
        "id AS objectid",
        """array(named_struct('path_no', 0, 'x', IF(id < 20000, 900D, 0D), 'y', 0D),
            named_struct('path_no', 0, 'x', IF(id < 20000, 990D, 50 * cos(id)),
                'y', IF(id < 20000, 0D, 50 * sin(id)))) AS shape""",
    )
    indexed = LineSet.of(lines)
    assert indexed.copies.count() == 19_999
    assert find_proximity_links(indexed, 0.001).count() == 0
    restored = indexed.with_copies(indexed.segments.rows.select("objectid"))
    assert restored.count() == restored.distinct().count() == 40_000


def test_join_near_handles_extreme_lengths_and_coordinates(spark):
    rows = [
        (1, -1e9, -1e9, 1e9, 1e9),
        (2, 3e8, 3e8 + 1, 3e8 + 1, 3e8),
        (3, 1e17, 0.0, 1e17, 0.0),
        (4, 1e17, -5.0, 1e17, 5.0),
        (5, -1e9, 1e9, 0.0, 1e3),
        (6, 1e300, 1e300, 1e300, 1e300),
    ]
    segments = SegmentSet.measure(
        spark.createDataFrame(rows, ["id", "x1", "y1", "x2", "y2"])
    )
    pairs = join_near(segments, segments, 1.0, "a.id < b.id").select("a.id", "b.id")
    assert set(map(tuple, pairs.collect())) == {(1, 2), (3, 4)}


@pytest.mark.parametrize(
    ("oddities", "x2", "salted"),
    [(1, "7e4D", False), (1, "1e12D", False), (300, "-2000D", True)],
)
def test_regular_segments_use_broadcast_join_despite_long_segments_or_skewed_cells(
    spark, oddities, x2, salted
):
    streets = spark.range(20_000).selectExpr(
        "id", "id * 300D AS x1", "9D AS y1", "id * 300D + 20 AS x2", "9D AS y2"
    )
    outliers = spark.range(-oddities, 0).selectExpr(
        "id", "-2020D", "-900D", x2, "-900D"
    )
    with overridden(
        spark, {tuning.CELL_SEGMENTS.key: 32, "spark.sql.adaptive.enabled": "false"}
    ):
        network = SegmentSet.measure(streets.union(outliers))
        edits = SegmentSet.measure(network.rows.where("id < 5"))
        nearby = join_near(network, edits, 10.0, how="semi").select("id")
        plan = get_physical_plan(nearby)
        assert set(collect_sorted_rows(nearby)) == {(n,) for n in range(-oddities, 5)}
    assert "BroadcastHashJoin LeftSemi" in plan
    assert ("SortMergeJoin" in plan) == ("hashpartitioning" in plan) == salted


def test_connected_components_merges_long_chains_across_regions(spark):
    nodes = random.Random(2).sample(range(10**6), 3000)
    edges = [(nodes[i], nodes[i + 1], i * 3000.0, 0.0) for i in range(2999) if i != 999]
    with overridden(
        spark, {tuning.TASK_LINKS.key: 200, "spark.sql.adaptive.enabled": "false"}
    ):
        labels = connected_components(
            spark.createDataFrame(edges, ["src", "dst", "x", "y"])
        )
    expected = [
        (node, min(chain)) for chain in (nodes[:1000], nodes[1000:]) for node in chain
    ]
    assert collect_sorted_rows(labels) == collect_sorted_rows(expected)


def test_nearest_sources_propagates_distances_across_blocks(spark):
    edges = spark.range(900).selectExpr(
        "string(id) AS src",
        "string(id + 1) AS dst",
        "1 AS weight",
        "double(id) AS x",
        "0D AS y",
    )
    sources = spark.sql("VALUES ('0', 8L), ('900', 7L) AS sources (node, source)")
    with overridden(spark, {tuning.TASK_LINKS.key: 200}):
        distances = nearest_sources(edges, sources)
    assert collect_sorted_rows(distances) == collect_sorted_rows(
        (str(n), *min((n, 8), (900 - n, 7))) for n in range(901)
    )


def test_walk_to_roots_handles_deep_tree_and_long_cycle(spark):
    parent_expr = (
        "CASE id WHEN 0 THEN NULL WHEN 1000 THEN 1299 ELSE id - 1 END AS parent"
    )
    walks = walk_to_roots(
        spark.range(1400).selectExpr("id AS node", parent_expr, "2L AS weight")
    )
    rooted_condition = (
        "ending = 'rooted' AND top = 0 AND depth = node AND weight = 2 * node + 2"
    )
    assert (
        walks.where(f"IF(node < 1000, {rooted_condition}, ending = 'cyclic')").count()
        == 1400
    )

"""Nearest-neighbour join of points to segments with the same join key, with no distance limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routelint.functions.planar import Point, Segment, distance_at, nearest_fraction
from routelint.functions.values import double
from routelint.operators.joins import lookup_join
from routelint.sources.workspace import materialize, materialize_and_count
from routelint.tuning import KEY_PAIRS

# Spatial index layout: leaves are square cells LEAF_M wide, and each node has 8 x 8 children.
LEAF_M = 32
LEVELS = 7
BITS_PER_LEVEL = 3


def nearest_candidates(
    points: DataFrame,
    segments: DataFrame,
    keys: Sequence[str],
    also_within: float = 0.0,
) -> DataFrame:
    """Join points to candidate segments on ``keys``, adding ``fraction`` and ``distance_m``.

    Points must have a unique ``objectid`` and finite ``x`` and ``y``. A point's candidates include
    all its nearest segments and all segments within ``also_within``. Hot keys, which would produce
    too many pairs, are searched through a bounding-box tree. Other keys use a plain equi-join.
    """
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    points, segments = points.where(keys_not_null), segments.where(keys_not_null)
    hot_keys, hot_key_count = materialize_and_count(
        _find_hot_keys(points, segments, keys)
    )
    if hot_key_count:
        regular_sides = [
            lookup_join(side, hot_keys, keys, "anti") for side in (points, segments)
        ]
        skewed_sides = [
            lookup_join(side, hot_keys, keys, "semi") for side in (points, segments)
        ]
        pairs = _sort_merge_join(*regular_sides, keys).unionByName(
            _search(*skewed_sides, keys, also_within)
        )
    else:
        pairs = _sort_merge_join(points, segments, keys)
    segment, point = Segment.of(), Point("x", "y")
    return pairs.selectExpr(
        "*", f"{nearest_fraction(segment, point)} AS fraction"
    ).selectExpr("*", f"{distance_at(segment, 'fraction', point)} AS distance_m")


def _sort_merge_join(
    points: DataFrame, segments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Spark's size estimate ignores exploded rows, so it might otherwise broadcast the segments.
    return points.join(segments.hint("merge"), list(keys))


def _find_hot_keys(
    points: DataFrame, segments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    tagged_keys = points.selectExpr(*keys, "true AS is_point").union(
        segments.selectExpr(*keys, "false")
    )
    pair_count_expr = (
        "(1D + count_if(is_point)) * (1D + count_if(NOT is_point)) AS pairs"
    )
    max_pairs = KEY_PAIRS.get(points.sparkSession)
    return (
        tagged_keys.groupBy(*keys)
        .agg(expr(pair_count_expr))
        .where(f"pairs > {max_pairs}")
        .drop("pairs")
    )


def _search(
    points: DataFrame, segments: DataFrame, keys: Sequence[str], also_within: float
) -> DataFrame:
    """Traverse the tree top-down for all points at once, with one join per level."""
    leaf_exprs = [
        f"floor(({axis}1 / 2 + {axis}2 / 2) / {LEAF_M}) AS node_{axis}" for axis in "xy"
    ]
    leaves = materialize(segments.distinct().selectExpr("*", *leaf_exprs))
    nodes = materialize(_build_tree_nodes(leaves, keys))
    node_keys = [*keys, "node_x", "node_y"]
    frontier = points.repartition("objectid").selectExpr(
        "*", "0L AS node_x", "0L AS node_y"
    )
    for level in reversed(range(LEVELS)):
        children = lookup_join(frontier, nodes.where(f"level = {level}"), node_keys)
        frontier = _prune_by_distance_bound(children, also_within).selectExpr(
            *points.columns, "child_x AS node_x", "child_y AS node_y"
        )
    return lookup_join(frontier, leaves, node_keys).drop("node_x", "node_y")


def _build_tree_nodes(leaves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per parent-child pair, with the bounding box of the child's segments."""
    bbox_aggs = [
        expr(f"{func}({func}_{axis}) AS {func}_{axis}")
        for axis in "xy"
        for func in ("min", "max")
    ]
    leaf_boxes = (
        leaves.selectExpr(
            "*",
            *(f"least({axis}1, {axis}2) AS min_{axis}" for axis in "xy"),
            *(f"greatest({axis}1, {axis}2) AS max_{axis}" for axis in "xy"),
        )
        .groupBy(*keys, "node_x", "node_y")
        .agg(*bbox_aggs)
    )
    child_exprs = [
        expr(f"shiftright(node_{axis}, {BITS_PER_LEVEL} * level) AS child_{axis}")
        for axis in "xy"
    ]
    parent_exprs = [
        f"IF(level = {LEVELS - 1}, 0L, shiftright(child_{axis}, {BITS_PER_LEVEL})) AS node_{axis}"
        for axis in "xy"
    ]
    return (
        leaf_boxes.selectExpr("*", f"explode(sequence(0, {LEVELS - 1})) AS level")
        .groupBy(*keys, "level", *child_exprs)
        .agg(*bbox_aggs)
        .selectExpr("*", *parent_exprs)
    )


def _prune_by_distance_bound(children: DataFrame, also_within: float) -> DataFrame:
    """Drop boxes whose minimum distance exceeds both the best upper bound and ``also_within``.

    Every side of a bounding box touches a segment, so the distance to a side's far corner is an
    upper bound on the distance to the nearest segment.
    """
    axis_gap = {
        axis: f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)" for axis in "xy"
    }
    near = {
        axis: f"least(abs(min_{axis} - {axis}), abs(max_{axis} - {axis}))"
        for axis in "xy"
    }
    far = {
        axis: f"greatest(abs(min_{axis} - {axis}), abs(max_{axis} - {axis}))"
        for axis in "xy"
    }
    upper_bound = (
        f"least(hypot({near['x']}, {far['y']}), hypot({far['x']}, {near['y']}))"
    )
    with_bounds = children.selectExpr(
        "*",
        f"hypot({axis_gap['x']}, {axis_gap['y']}) AS at_least",
        f"min({upper_bound}) OVER (PARTITION BY objectid) AS at_most",
    )
    return with_bounds.where(
        f"at_least <= greatest(at_most, {double(also_within)}) * (1 + 1e-9D)"
    )

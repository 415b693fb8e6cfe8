"""Graph algorithms for networks with a diameter of hundreds of edges.

Plain label propagation would take hundreds of shuffles. Road edges have a location, so the graph
is partitioned spatially: each task solves its own subgraph, and only results that cross partition
boundaries go on to the next iteration. Every iteration is materialized.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from routelint.functions.values import double
from routelint.kernels import graphs
from routelint.operators.joins import lookup_join
from routelint.sources.workspace import materialize, materialize_and_count
from routelint.tuning import TASK_LINKS

INITIAL_REGION_M = 16_384
REGION_GROWTH_FACTOR = 16

# Shortest-path search range-partitions strips of this height into blocks of equal edge count.
STRIP_M = 131_072

# Factor by which the number of tree levels traversed grows with each pointer-jumping iteration.
ANCESTOR_STRIDE = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (src, dst, x, y) with the minimum node ID in its component.

    Each task labels its local components with their minimum node ID. A node with several labels
    connects them, and those connections form the much smaller graph of the next iteration.
    """
    contract = partial(graphs.contract, task_links=TASK_LINKS.get(edges.sparkSession))
    label_history = []
    region_m, edges_remaining = INITIAL_REGION_M, True
    while edges_remaining:
        region = ", ".join(f"bigint({axis} / {double(region_m)})" for axis in "xy")
        local_labels = materialize(
            edges.selectExpr("src", "dst", "x", "y", f"xxhash64({region}) AS region")
            .hint("rebalance", "region")
            .mapInArrow(contract, "node BIGINT, name BIGINT, x DOUBLE, y DOUBLE")
        )
        min_labels = local_labels.groupBy("node").agg(expr("min(name) AS component"))
        label_history.append(min_labels)
        edges, edges_remaining = materialize_and_count(
            lookup_join(local_labels, min_labels, ["node"])
            .where("name <> component")
            .groupBy(expr("component AS src"), expr("name AS dst"))
            .agg(expr("min(x) AS x"), expr("min(y) AS y"))
        )
        region_m = min(region_m * REGION_GROWTH_FACTOR, 1e300)
    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        merged = labels.selectExpr("node AS component", "component AS merged")
        labels = lookup_join(previous_labels, merged, ["component"], "left").selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return labels


def with_component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``component_size`` with an aggregate and join, as one component may hold most nodes."""
    labels = materialize(labels)
    sizes = labels.groupBy("component").agg(expr("count(*) AS component_size"))
    return lookup_join(labels, sizes, ["component"], "left")


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ``distance`` from each ``node`` to its nearest ``source`` (lowest ID on ties).

    Edges are (src, dst, weight, x, y) with string node IDs and positive integer weights, and
    sources are (node, source). Unreachable nodes are omitted. A block is recomputed only when
    another block has improved the label of a boundary node that they share.
    """
    edges, edge_count = materialize_and_count(edges)
    num_blocks = max(1, math.ceil(edge_count / TASK_LINKS.get(edges.sparkSession)))
    edges = materialize(
        edges.repartitionByRange(
            num_blocks, expr(f"floor(y / {STRIP_M})"), "x", "src", "dst"
        ).selectExpr("src", "dst", "weight", "spark_partition_id() AS block")
    )
    members = materialize(
        edges.selectExpr("block", "explode(array(src, dst)) AS node").distinct()
    )
    sources = materialize(sources.selectExpr("node", "0L AS distance", "source"))
    shared_nodes = members.groupBy("node").count().where("count > 1")
    boundary_nodes = materialize(lookup_join(members, shared_nodes, ["node"], "semi"))
    labels = frontier = materialize(members.join(sources, "node"))
    schema = "node STRING, distance BIGINT, source BIGINT, found_in INT"
    while active_blocks := [
        row.block for row in frontier.select("block").distinct().collect()
    ]:
        # Each block's edges are stored in a separate file, so this filter skips inactive files.
        active_edges, active_labels = (
            df.where(col("block").isin(active_blocks)).groupBy("block")
            for df in (edges, labels)
        )
        updates = materialize(
            active_edges.cogroup(active_labels).applyInArrow(graphs.relax, schema)
        )
        boundary_updates = boundary_nodes.join(updates, "node").where(
            "block <> found_in"
        )
        frontier = materialize(boundary_updates.drop("found_in"))
        labels = labels.union(frontier).unionByName(
            updates.withColumnRenamed("found_in", "block")
        )
    candidates = sources.unionByName(labels.drop("block"))
    nearest = candidates.groupBy("node").agg(
        expr("min(struct(distance, source)) AS best")
    )
    return nearest.selectExpr("node", "best.*")


def walk_to_roots(nodes: DataFrame) -> DataFrame:
    """Traverse from each (node, parent, weight) row to its root using pointer jumping.

    Returns, per node, the ``top`` ancestor reached, the ``depth`` to it, the total ``weight`` and
    an ``ending``: 'rooted' if that ancestor has no parent, 'broken' if its parent is unknown, or
    'cyclic'. Every iteration resolves at least one path unless all remaining paths are cyclic.
    """
    known_nodes = nodes.selectExpr("node AS parent", "true AS is_listed")
    ending = "CASE WHEN is_listed THEN 'cyclic' WHEN parent IS NULL THEN 'rooted' ELSE 'broken' END"
    is_pending = "ending = 'cyclic'"
    paths, pending_count = materialize_and_count(
        lookup_join(nodes, known_nodes, ["parent"], "left").selectExpr(
            "node",
            "parent",
            "node AS top",
            "0L AS depth",
            "weight",
            f"{ending} AS ending",
        ),
        is_pending,
    )
    previous_count = None
    while pending_count not in (0, previous_count):
        parent_paths = paths.selectExpr("node AS parent", "struct(*) AS rest")
        extended = paths.where(is_pending)
        for _ in range(ANCESTOR_STRIDE - 1):
            extended = lookup_join(
                extended, parent_paths, ["parent"], "left"
            ).selectExpr(
                "node",
                "rest.parent",
                "coalesce(rest.top, top) AS top",
                "try_add(depth, coalesce(rest.depth + 1, 0)) AS depth",
                "try_add(weight, coalesce(rest.weight, 0)) AS weight",
                "coalesce(rest.ending, ending) AS ending",
            )
        previous_count = pending_count
        paths, pending_count = materialize_and_count(
            paths.where(f"NOT {is_pending}").union(extended), is_pending
        )
    return paths.drop("parent")

"""Connected components and shortest paths on a task-local subgraph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routelint.kernels.arrays import numbers, expand_ranges


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node ID in their component."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent


def contract(
    batches: Iterator[pa.RecordBatch], task_links: int
) -> Iterator[pa.RecordBatch]:
    """Label nodes by connected component within each chunk of about ``task_links`` links."""
    buffer, num_buffered_links = [], 0
    for batch in batches:
        buffer.append(batch)
        num_buffered_links += batch.num_rows
        if num_buffered_links >= task_links:
            yield _label_nodes(pa.Table.from_batches(buffer))
            buffer, num_buffered_links = [], 0
    if num_buffered_links:
        yield _label_nodes(pa.Table.from_batches(buffer))


def _label_nodes(links: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([numbers(links["src"]), numbers(links["dst"])])
    nodes, first_seen, node_idx = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    component_ids = nodes[
        label_connected_components(len(nodes), *np.split(node_idx, 2))
    ]
    x, y = (numbers(links[axis])[first_seen % len(links)] for axis in "xy")
    return pa.record_batch({"node": nodes, "name": component_ids, "x": x, "y": y})


def relax(key: tuple, links: pa.Table, labels: pa.Table) -> pa.Table:
    """Propagate (distance, source) labels through a block and return those that improved."""
    endpoints = pa.chunked_array([*links["src"].chunks, *links["dst"].chunks])
    nodes = pc.unique(endpoints)
    edge_src = numbers(pc.index_in(endpoints, nodes))
    src_order = np.argsort(edge_src)
    edge_dst = np.roll(edge_src, len(links))[src_order]
    degree = np.bincount(edge_src, minlength=len(nodes))
    edge_offsets = np.cumsum(degree) - degree

    # Encode each label as a single integer that sorts by distance, then source.
    sources, source_idx = np.unique(numbers(labels["source"]), return_inverse=True)
    cost = np.tile(numbers(links["weight"]).astype(np.int64), 2)[src_order] * len(
        sources
    )
    labelled_idx = numbers(pc.index_in(labels["node"], nodes))
    best = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(
        best, labelled_idx, numbers(labels["distance"]) * len(sources) + source_idx
    )
    initial = best.copy()

    frontier = np.unique(labelled_idx)
    while len(frontier):
        frontier_idx, edge_idx = expand_ranges(edge_offsets[frontier], degree[frontier])
        target = edge_dst[edge_idx]
        candidate = best[frontier][frontier_idx] + cost[edge_idx]
        is_better = candidate < best[target]
        np.minimum.at(best, target[is_better], candidate[is_better])
        frontier = np.unique(target[is_better])

    improved_idx = np.flatnonzero(best < initial)
    distance, source_idx = np.divmod(best[improved_idx], len(sources))
    return pa.table(
        {
            "node": nodes.take(improved_idx),
            "distance": distance,
            "source": sources[source_idx],
            "found_in": pa.repeat(key[0], len(improved_idx)),
        }
    )

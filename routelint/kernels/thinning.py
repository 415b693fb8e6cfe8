"""Douglas-Peucker simplification, vectorized across paths."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from routelint.kernels.arrays import (
    flatten_vertices,
    build_list_array,
    numbers,
    expand_ranges,
)


def compute_keep_mask(
    x: np.ndarray, y: np.ndarray, is_anchor: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the vertices to keep.

    ``is_anchor`` marks vertices that are always kept and must include both endpoints of every path.
    """
    keep = is_anchor.copy()
    anchors = np.flatnonzero(keep)
    first, last = anchors[:-1], anchors[1:]
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        counts = last - first - 1
        span_idx, interior_idx = expand_ranges(first + 1, counts)
        dx = (x[last] - x[first])[span_idx]
        dy = (y[last] - y[first])[span_idx]
        px = x[interior_idx] - x[first][span_idx]
        py = y[interior_idx] - y[first][span_idx]
        fraction = np.clip(
            (px * dx + py * dy) / np.maximum(dx * dx + dy * dy, 1e-300), 0, 1
        )
        error_sq = np.nan_to_num(
            (px - fraction * dx) ** 2 + (py - fraction * dy) ** 2, nan=np.inf
        )
        max_error_sq = np.maximum.reduceat(error_sq, np.cumsum(counts) - counts)
        farthest = np.flatnonzero(
            (error_sq == max_error_sq[span_idx]) & (error_sq > tolerance**2)
        )
        split_spans, first_match = np.unique(span_idx[farthest], return_index=True)
        split_idx = interior_idx[farthest[first_match]]
        keep[split_idx] = True
        first = np.concatenate([first[split_spans], split_idx])
        last = np.concatenate([split_idx, last[split_spans]])
    return keep


def get_retained_vertex_positions(
    shapes: pa.ListArray, tolerance: float
) -> pa.ListArray:
    """Return the 1-based positions of the vertices to keep in each shape."""
    row_idx, fields, has_next = flatten_vertices(shapes)
    is_endpoint = ~(has_next & np.roll(has_next, 1))
    keep = compute_keep_mask(
        numbers(fields["x"]), numbers(fields["y"]), is_endpoint, tolerance
    )
    position = np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx) + 1
    return build_list_array(
        row_idx[keep], pa.array(position[keep], pa.int32()), len(shapes)
    )

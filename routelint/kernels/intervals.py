"""Resolve overlapping intervals by priority, vectorized across groups of intervals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routelint.kernels.arrays import (
    flatten_structs,
    flatten_vertices,
    build_list_array,
    numbers,
)


def find_breakpoints(
    group_ids: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct endpoints (group, value) and each interval's two indices there."""
    groups = np.tile(group_ids, 2)
    values = np.concatenate([low, high])
    order = np.lexsort((values, groups))
    groups, values = groups[order], values[order]
    is_new = np.ones(len(order), dtype=bool)
    is_new[1:] = (groups[1:] != groups[:-1]) | (values[1:] != values[:-1])
    breakpoint_idx = np.empty_like(order)
    breakpoint_idx[order] = np.cumsum(is_new) - 1
    return groups[is_new], values[is_new], *np.split(breakpoint_idx, 2)


def find_last_covering_range(
    size: int, first: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Return the index of the last range covering each of ``size`` positions, or -1 if none does.

    Uses a reverse sparse table: each range is the union of two power-of-two blocks, and each block
    pushes its maximum down to its halves, so ranges are never expanded element by element.
    """
    last_range = np.full(size, -1)
    level = np.frexp(stop - first)[1] - 1
    for power in range(level.max(initial=-1), -1, -1):
        range_idx = np.flatnonzero(level == power)
        np.maximum.at(last_range, first[range_idx], range_idx)
        np.maximum.at(last_range, stop[range_idx] - (1 << power), range_idx)
        if half := (1 << power) >> 1:
            last_range[half:] = np.maximum(last_range[half:], last_range[:-half])
    return last_range


def overlay_groups(
    batches: Iterator[pa.RecordBatch], layers: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Overlay intervals presorted by key and slice, buffering groups that span batches."""
    buffer = []
    for batch in batches:
        last_group_start = np.flatnonzero(_group_start_mask(batch)).max(initial=0)
        if last_group_start:
            yield _overlay(
                pa.concat_batches([*buffer, batch[:last_group_start]]), layers
            )
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield _overlay(pa.concat_batches(buffer), layers)


def _group_start_mask(batch: pa.RecordBatch) -> np.ndarray:
    is_group_start = np.ones(len(batch), dtype=bool)
    changes = (
        pc.not_equal(batch[name][1:], batch[name][:-1]) for name in ("key", "slice")
    )
    is_group_start[1:] = numbers(pc.or_(*changes))
    return is_group_start


def _overlay(batch: pa.RecordBatch, layers: Sequence[str]) -> pa.RecordBatch:
    is_group_start = _group_start_mask(batch)
    group_ids, breakpoints, first, stop = find_breakpoints(
        np.cumsum(is_group_start) - 1, numbers(batch["low"]), numbers(batch["high"])
    )
    priority_order = np.argsort(numbers(batch["priority"]))
    layer_no = numbers(batch["layer_no"])[priority_order]
    selected_rows = {}
    for layer_idx, layer in enumerate(layers):
        layer_rows = priority_order[layer_no == layer_idx]
        selected_rows[layer] = np.append(layer_rows, -1)[
            find_last_covering_range(
                len(breakpoints), first[layer_rows], stop[layer_rows]
            )
        ]
    covered = np.flatnonzero(np.max(list(selected_rows.values()), axis=0) >= 0)
    values = {
        layer: batch["value"].take(
            pa.array(row_idx[covered], mask=row_idx[covered] < 0)
        )
        for layer, row_idx in selected_rows.items()
    }
    key = batch["key"].filter(is_group_start).take(group_ids[covered])
    return pa.record_batch(
        {
            "key": key,
            "low": breakpoints[covered],
            "high": breakpoints[covered + 1],
            **values,
        }
    )


def index_measures(shapes: pa.Array) -> pa.Array:
    """Split each shape's measures into sorted intervals that each map to at most one segment.

    An interval runs from its ``low`` to the next interval's. ``start`` is the index of its
    segment's first vertex.
    """
    row_idx, (_, _, m), start = _extract_measured_segments(shapes)
    # Reverse so the first segment takes priority, and use nextafter to make the end inclusive.
    start = start[m[start] < m[start + 1]][::-1]
    shape_idx, breakpoints, first, stop = find_breakpoints(
        row_idx[start], m[start], np.nextafter(m[start + 1], np.inf)
    )
    segment_idx = find_last_covering_range(len(breakpoints), first, stop)
    vertex_idx = pa.array(
        start[segment_idx] - np.searchsorted(row_idx, shape_idx),
        pa.int32(),
        mask=segment_idx < 0,
    )
    return build_list_array(
        shape_idx,
        pa.StructArray.from_arrays([breakpoints, vertex_idx], ["low", "start"]),
        len(shapes),
    )


def index_segments(shapes: pa.Array) -> pa.Array:
    """List each shape's measured segments in vertex order, with two non-decreasing bounds.

    ``reached`` is the running maximum measure up to a segment's end, and ``ahead`` is the next
    float above the minimum measure from its start onward. ``start`` is its first vertex's index.
    """
    row_idx, (x, y, m), start = _extract_measured_segments(shapes)
    low = np.minimum(m[start], m[start + 1])
    high = np.maximum(m[start], m[start + 1])
    # Breakpoint indices increase across shapes, so the running min and max stay within a shape.
    _, breakpoints, first, stop = find_breakpoints(row_idx[start], low, high)
    fields = {
        "reached": breakpoints[np.maximum.accumulate(stop)],
        "ahead": np.nextafter(
            breakpoints[np.minimum.accumulate(first[::-1])[::-1]], np.inf
        ),
        "start": (start - np.searchsorted(row_idx, row_idx[start])).astype(np.int32),
    }
    for endpoint, vertex_idx in enumerate([start, start + 1], 1):
        fields |= {
            f"x{endpoint}": x[vertex_idx],
            f"y{endpoint}": y[vertex_idx],
            f"m{endpoint}": m[vertex_idx],
        }
    segments = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return build_list_array(row_idx[start], segments, len(shapes))


def clip_segments(segments: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
    """Clip each row's segments to a measure range and join them into paths, or null if none remain.

    ``segments`` is a slice of the output of ``index_segments``.
    """
    row_idx, fields = flatten_structs(segments)
    x, y, m = (
        np.column_stack([numbers(fields[v + endpoint]) for endpoint in "12"])
        for v in "xym"
    )
    low = numbers(low)[row_idx]
    high = numbers(high)[row_idx]
    in_range = (m.min(axis=1) < high) & (m.max(axis=1) > low)
    clipped_m = np.clip(m, low[:, None], high[:, None])
    is_clipped = in_range[:, None] & (clipped_m != m)
    clipped_idx, _ = np.nonzero(is_clipped)
    fraction = (clipped_m[is_clipped] - m[clipped_idx, 0]) / (
        m[clipped_idx, 1] - m[clipped_idx, 0]
    )
    for axis in (x, y):
        axis[is_clipped] = axis[clipped_idx, 0] + fraction * (
            axis[clipped_idx, 1] - axis[clipped_idx, 0]
        )

    is_adjacent = (np.diff(row_idx) == 0) & (np.diff(numbers(fields["start"])) == 1)
    is_path_start = in_range.copy()
    is_path_start[1:] &= ~(is_adjacent & in_range[:-1]) | is_clipped[1:, 0]
    # Emit every segment's end vertex, and its start vertex only if it starts a path.
    segment_idx, endpoint = np.nonzero(np.column_stack([is_path_start, in_range]))
    vertex_rows = row_idx[segment_idx]
    path_no = np.cumsum(is_path_start, dtype=np.int32)[segment_idx]
    values = [
        path_no - path_no[np.searchsorted(vertex_rows, vertex_rows)],
        *(v[segment_idx, endpoint] for v in (x, y, clipped_m)),
    ]
    shapes = build_list_array(
        vertex_rows,
        pa.StructArray.from_arrays(values, ["path_no", *"xym"]),
        len(segments),
    )
    return pc.if_else(pc.greater(shapes.value_lengths(), 0), shapes, None)


def _extract_measured_segments(
    shapes: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vertices' row indices, their x, y and m, and each finite segment's start index."""
    row_idx, fields, has_next = flatten_vertices(shapes)
    coordinates = np.array([numbers(fields[name]) for name in "xym"])
    is_finite = np.isfinite(coordinates).all(axis=0)
    return (
        row_idx,
        coordinates,
        np.flatnonzero(has_next[:-1] & is_finite[:-1] & is_finite[1:]),
    )

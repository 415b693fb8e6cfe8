"""Helpers for ragged arrays: many short lists stored in one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array, with nulls as NaN."""
    return column.to_numpy(zero_copy_only=False)


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand (start, count) ranges into flat arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - (np.cumsum(counts) - counts))[range_idx],
    )


def build_list_array(
    row_idx: np.ndarray, values: pa.Array, num_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The input must be sorted by ``row_idx``."""
    offsets = np.searchsorted(row_idx, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_structs(rows: pa.ListArray) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Flatten lists of structs into each element's row index and one array per field."""
    counts = numbers(pc.list_value_length(rows).fill_null(0))
    structs = rows.flatten()
    return np.repeat(np.arange(len(rows)), counts), dict(
        zip(structs.type.names, structs.flatten())
    )


def flatten_vertices(
    shapes: pa.ListArray,
) -> tuple[np.ndarray, dict[str, pa.Array], np.ndarray]:
    """Return each vertex's row index, its fields, and whether its path has a next vertex."""
    row_idx, fields = flatten_structs(shapes)
    path_no = np.nan_to_num(numbers(fields["path_no"]), nan=0.5)
    has_next = np.zeros(len(row_idx), dtype=bool)
    has_next[:-1] = (row_idx[1:] == row_idx[:-1]) & (path_no[1:] == path_no[:-1])
    return row_idx, fields, has_next

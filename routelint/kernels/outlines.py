"""Scanline computation of the dissolved buffer within one sheet (grid tile).

A segment's buffer is convex, so it intersects a horizontal scanline in one interval, and dissolving
reduces to merging intervals into runs. Unlike polygon clipping, this is robust to coincident edges.
Positions are linearized as ``line * stride + x``, so a single sort covers the whole sheet.

Positions are integers on a global grid, and a sheet's line 0 repeats the last line of the sheet
below. Adjacent sheets therefore agree exactly on where outlines cross their shared boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from routelint.kernels.arrays import numbers, expand_ranges
from routelint.kernels.graphs import label_connected_components
from routelint.kernels.thinning import compute_keep_mask

# Intervals are generated in chunks that fit the CPU cache, and merged many chunks at a time.
CHUNK_INTERVALS = 8_000
CHUNKS_PER_MERGE = 128

# Outline simplification tolerance, as a fraction of the scanline spacing.
THINNING_FACTOR = 0.2

# Horizontal resolution: the number of grid steps per scanline spacing.
STEPS_PER_SPACING = 1 << 16

# A row with ``wkt`` is an outline piece from grid point ``first`` to ``last``. A row without it
# is a seam: ``first`` identifies where its fragment continues on an adjacent sheet.
OUTLINE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("area_id", "sheet_x", "sheet_y", "fragment"), pa.int64()),
        **dict.fromkeys(("first", "last", "lowest"), pa.list_(pa.int64())),
        "swept_sq_m": pa.float64(),
        "wkt": pa.string(),
    }
)


class ScanlineConfig(NamedTuple):
    """Buffer radius and scanline spacing, in metres, and the number of scanlines per sheet."""

    radius: float
    spacing: float
    lines: int

    @property
    def width(self) -> int:
        return self.lines * STEPS_PER_SPACING

    @property
    def stride(self) -> int:
        return 2 * self.width

    def origin(self, sheet: pa.Table) -> tuple[int, int]:
        """Return the global grid coordinates of the sheet's step 0 and line 0."""
        column, row = (sheet[f"sheet_{axis}"][0].as_py() for axis in "xy")
        return column * self.width, row * self.lines - 1

    def intervals(
        self, sheet: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield chunks of scanline intervals as (segment index, start, end) arrays."""
        x1, y1, x2, y2 = (numbers(sheet[name]) for name in ("x1", "y1", "x2", "y2"))
        west, south = self.origin(sheet)
        dx = x2 - x1
        dy = np.where(y1 == y2, 1e-100, y2 - y1)
        tangent_offset = self.radius * np.sign(dy) * dx / np.hypot(dx, dy)
        first, stop = (
            np.clip(
                np.ceil(y / self.spacing - 0.5), south, south + self.lines + 1
            ).astype(np.int64)
            for y in (
                np.minimum(y1, y2) - self.radius,
                np.maximum(y1, y2) + self.radius,
            )
        )
        chunk_ids = np.cumsum(stop - first) // CHUNK_INTERVALS
        for chunk in np.split(
            np.arange(len(x1)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            range_idx, line = expand_ranges(first[chunk], stop[chunk] - first[chunk])
            segment_idx = chunk[range_idx]
            start_x = x1[segment_idx]
            seg_dx = dx[segment_idx]
            seg_dy = dy[segment_idx]
            offset = tangent_offset[segment_idx]
            height = (line + 0.5) * self.spacing - y1[segment_idx]
            line_offset = (line - south) * self.stride
            bounds = []
            # Snap starts and ends to different odd steps, so a start never coincides with an end
            # and neither falls on a sheet boundary.
            for op, odd_step in ((np.subtract, 1), (np.add, 3)):
                # The circle centred at this fraction of the segment extends farthest on the line.
                fraction = np.clip(op(height, offset) / seg_dy, 0, 1)
                half_chord = np.sqrt(
                    np.maximum(self.radius**2 - (height - fraction * seg_dy) ** 2, 0)
                )
                x = op(start_x + fraction * seg_dx, half_chord) * (
                    STEPS_PER_SPACING / self.spacing
                )
                steps = np.floor(x).astype(np.int64) & -4 | odd_step
                bounds.append(line_offset + np.clip(steps - west, 0, self.width))
            is_nonempty = bounds[0] < bounds[1]
            yield segment_idx[is_nonempty], bounds[0][is_nonempty], bounds[1][
                is_nonempty
            ]

    def runs(self, sheet: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted starts and ends of the merged intervals."""
        starts = ends = np.empty(0, dtype=np.int64)
        chunks = self.intervals(sheet)
        while batch := list(islice(chunks, CHUNKS_PER_MERGE)):
            _, new_starts, new_ends = zip(*batch)
            starts = np.sort(np.concatenate([starts, *new_starts]))
            ends = np.sort(np.concatenate([ends, *new_ends]))
            is_run_start = np.ones(len(starts), dtype=bool)
            is_run_start[1:] = starts[1:] > ends[:-1]
            starts = starts[is_run_start]
            ends = ends[np.roll(is_run_start, -1)]
        return starts, ends


def prune_segments(config: ScanlineConfig, sheet: pa.Table) -> pa.Table:
    """Drop redundant segments, returning a subset that produces the same runs."""
    keep = np.zeros(len(sheet), dtype=bool)
    for segment_idx, starts, ends in config.intervals(sheet):
        order = np.lexsort((-ends, starts))
        prev_max_end = np.maximum.accumulate(np.append(-1, ends[order]))[:-1]
        keep[segment_idx[order][ends[order] > prev_max_end]] = True
    return sheet.filter(keep)


def compute_sheet_coverage(config: ScanlineConfig, sheet: pa.Table) -> pa.Table:
    """Return a single row with the area that the buffer covers on this sheet."""
    starts, ends = config.runs(sheet)
    area = (
        (ends - starts)[starts >= config.stride].sum()
        * config.spacing**2
        / STEPS_PER_SPACING
    )
    return pa.table({"area_id": sheet["area_id"][:1], "area_sq_m": [area]})


def trace_sheet_outline(config: ScanlineConfig, sheet: pa.Table) -> pa.Table:
    """Return the outline pieces and seams of each connected fragment. See ``OUTLINE_SCHEMA``."""
    outline = _Outline(config, sheet)
    keys = sheet.select(["area_id", "sheet_x", "sheet_y"])[:1].to_pylist()[0]
    rows = [keys | row for row in (*outline.pieces(), *outline.seams())]
    return pa.Table.from_pylist(rows, OUTLINE_SCHEMA)


class _Outline:
    """A sheet's run endpoints (starts, then ends), linked into rings with the interior on the left.

    The outline passes down through starts and up through ends. In the band between two scanlines,
    the k-th entry point therefore connects to the k-th exit point.
    """

    def __init__(self, config: ScanlineConfig, sheet: pa.Table):
        starts, ends = config.runs(sheet)
        line, x = np.divmod(np.concatenate([starts, ends]), config.stride)
        entry_order, exit_order = (
            np.argsort(np.concatenate(positions), kind="stable")
            for positions in (
                [starts, ends + config.stride],
                [starts + config.stride, ends],
            )
        )
        self.following = np.empty_like(entry_order)
        self.following[entry_order] = exit_order
        self.walks, ring_ids = _find_cycles(self.following.tolist())
        # Each run connects the rings that contain its two endpoints.
        self.fragment = label_connected_components(
            len(self.walks), *np.split(ring_ids, 2)
        )[ring_ids]

        midline = line + np.repeat([-0.5, 0.5], len(starts))
        self.is_clipped = (x == 0) | (x == config.width)
        follows_boundary = self.is_clipped & (x[self.following] == x)
        self.leads_on = (midline > 0) & (midline < config.lines) & ~follows_boundary
        self.is_shared_start = (midline < line) & (line % config.lines == 0)
        west, south = config.origin(sheet)
        self.x = x + west
        self.line = line + south
        self.gap = midline + south
        self.spacing = config.spacing

    def pieces(self) -> Iterator[dict]:
        """Yield the pieces of each ring, excluding sections that only follow the sheet boundary."""
        for ring in self.walks:
            has_next = self.leads_on[ring]
            piece_starts = np.flatnonzero(
                has_next & (self.is_clipped[ring] | ~np.roll(has_next, 1))
            )
            if len(piece_starts):
                for part in np.split(
                    np.roll(ring, -piece_starts[0]), piece_starts[1:] - piece_starts[0]
                ):
                    yield self._piece(part[self.leads_on[part]])
            elif has_next.all():
                yield self._piece(ring)

    def seams(self) -> Iterator[dict]:
        """Yield a seam per run on a shared scanline and per covered section of a side boundary."""
        clipped_idx = np.flatnonzero(self.is_clipped)
        is_seam_start = np.ones(len(clipped_idx), dtype=bool)
        is_seam_start[1:] = (np.diff(self.line[clipped_idx]) != 1) | (
            np.diff(self.x[clipped_idx]) != 0
        )
        for seam_type, point_indices in enumerate(
            [np.flatnonzero(self.is_shared_start), clipped_idx[is_seam_start]]
        ):
            for point_idx in point_indices:
                seam_key = [seam_type, self.line[point_idx], self.x[point_idx]]
                yield {"fragment": self.fragment[point_idx], "first": seam_key}

    def _piece(self, edge_starts: np.ndarray) -> dict:
        """Build the row for a simplified linestring through ``edge_starts`` and the next point.

        Where the outline reverses on a scanline or crosses a side boundary, it does so halfway to
        the next scanline.
        """
        point_indices = np.append(edge_starts, self.following[edge_starts[-1]])
        midline = self.gap[edge_starts]
        x = self.x[point_indices]
        line = self.line[point_indices]
        is_clipped = self.is_clipped[point_indices]
        y = np.where(is_clipped, np.append(midline, midline[-1]), line)
        turns = np.flatnonzero(
            (line[:-1] == line[1:]) | is_clipped[:-1] | is_clipped[1:]
        )
        insert_idx = np.repeat(turns + 1, 2)
        steps = np.insert(
            x, insert_idx, np.column_stack([x[turns], x[turns + 1]]).ravel()
        )
        lines = np.insert(y, insert_idx, np.repeat(midline[turns], 2))
        points = (
            np.column_stack([steps / STEPS_PER_SPACING, lines + 0.5]) * self.spacing
        )
        is_endpoint = np.isin(np.arange(len(points)), [0, len(points) - 1])
        keep = compute_keep_mask(*points.T, is_endpoint, THINNING_FACTOR * self.spacing)
        output_points = (
            points
            if keep.sum() <= 4 and point_indices[0] == point_indices[-1]
            else points[keep]
        )
        return {
            "fragment": self.fragment[edge_starts[0]],
            "first": [int(2 * y[0]), x[0]],
            "last": [int(2 * y[-1]), x[-1]],
            "lowest": min(
                np.column_stack([line, x])[~is_clipped].tolist(), default=None
            ),
            "swept_sq_m": (points[:-1, 0] + points[1:, 0]) @ np.diff(points[:, 1]) / 2,
            "wkt": f"LINESTRING ({', '.join(f'{a:.4f} {b:.4f}' for a, b in output_points.tolist())})",
        }


def _find_cycles(permutation: list[int]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the cycles of a permutation and each element's cycle ID."""
    cycle_ids, cycles = [-1] * len(permutation), []
    for element in range(len(permutation)):
        cycle = []
        while cycle_ids[element] < 0:
            cycle_ids[element] = len(cycles)
            cycle.append(element)
            element = permutation[element]
        if cycle:
            cycles.append(np.array(cycle))
    return cycles, np.array(cycle_ids, dtype=np.int64)

"""Scanline computation of the areas and outlines of dissolved buffers around groups of segments.

The plane is partitioned into square tiles, and a task handles one area's part of one tile. Tiles
are only units of work: outlines are stitched across tile edges, and no task holds a whole area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest
from pyspark.sql.pandas.types import from_arrow_schema

from routelint.functions.values import double
from routelint.kernels import outlines
from routelint.operators.graph import connected_components
from routelint.operators.grid import explode_to_cells
from routelint.operators.joins import lookup_join
from routelint.operators.ordered import find_slicing
from routelint.operators.segments import COORDINATES
from routelint.sources.workspace import materialize
from routelint.tuning import shuffle_partitions

TILE_SIZE_M = 8192.0

# No valid map coordinate is this large. A segment with a vertex beyond it is a digitizing error
# that would cross billions of tiles, so its buffer is computed as a simple strip.
MAX_COORDINATE_M = 1e8

# A buffer is at least twice this many scanlines thick, so the relative area error is below 1/64.
AREA_SCANLINES_PER_RADIUS = 32

# Outline vertices lie on the true boundary, and edges deviate from it by less than one scanline.
OUTLINE_SCANLINES_PER_RADIUS = 20

_TILE_KEYS = ("area_id", "sheet_x", "sheet_y")
_LENGTH = "hypot(x2 - x1, y2 - y1)"


def buffer_areas(
    segments: DataFrame, radius: float, tile_size_m: float = TILE_SIZE_M
) -> DataFrame:
    """Return the area (``area_sq_m``) within ``radius`` of the segments of each ``area_id``."""
    scan_config = _build_scanner(radius, AREA_SCANLINES_PER_RADIUS, tile_size_m)
    in_bounds, out_of_bounds = _split_out_of_bounds(segments)
    tile_areas = _group_by_tile(in_bounds, scan_config).applyInArrow(
        lambda tile: outlines.compute_sheet_coverage(scan_config, tile),
        "area_id BIGINT, area_sq_m DOUBLE",
    )
    partial_areas = tile_areas.union(_strip_areas(out_of_bounds, radius))
    return partial_areas.groupBy("area_id").agg(expr("sum(area_sq_m) AS area_sq_m"))


def buffer_polygons(
    segments: DataFrame, radius: float, tile_size_m: float = TILE_SIZE_M
) -> DataFrame:
    """Buffer the segments by ``radius`` and dissolve them by ``area_id`` into polygons with holes.

    A polygon has one counter-clockwise shell and ``hole_count`` clockwise rings with ``is_hole``.
    To bound row size, rings are returned in pieces: WKT linestrings, each of which ends where its
    ``next_piece_id`` begins. Most rings are one closed piece. Polygons, rings and their ids don't
    depend on ``tile_size_m``. A segment with a vertex beyond ``MAX_COORDINATE_M`` becomes a
    separate strip polygon.
    """
    scan_config = _build_scanner(radius, OUTLINE_SCANLINES_PER_RADIUS, tile_size_m)
    in_bounds, out_of_bounds = _split_out_of_bounds(segments)
    tile_outlines = _group_by_tile(in_bounds, scan_config).applyInArrow(
        lambda tile: outlines.trace_sheet_outline(scan_config, tile),
        from_arrow_schema(outlines.OUTLINE_SCHEMA),
    )
    return _stitch_polygons(tile_outlines, tile_size_m).unionByName(
        _strip_outlines(out_of_bounds, radius)
    )


def _stitch_polygons(tile_outlines: DataFrame, tile_size_m: float) -> DataFrame:
    """Link pieces into rings by endpoint, and merge fragments into polygons across tile edges."""
    tile_outlines = materialize(
        tile_outlines.selectExpr(
            *("area_id", "lowest", "swept_sq_m", "wkt"),
            *(f"sheet_{axis} * {double(tile_size_m)} AS {axis}" for axis in "xy"),
            f"xxhash64('fragment', {', '.join(_TILE_KEYS)}, fragment) AS fragment",
            "xxhash64(area_id, first) AS piece_id",
            "xxhash64(area_id, last) AS next_piece_id",
        )
    )
    edges = tile_outlines.selectExpr(
        "piece_id AS src", "IF(wkt IS NULL, fragment, next_piece_id) AS dst", "x", "y"
    )
    components = materialize(connected_components(edges.where("src <> dst")))
    pieces = tile_outlines.where("wkt IS NOT NULL")
    for node_col, component_col in (("piece_id", "ring"), ("fragment", "polygon")):
        pieces = pieces.join(components.toDF(node_col, component_col), node_col, "left")
        pieces = pieces.withColumn(component_col, coalesce(component_col, node_col))
    rings = materialize(
        pieces.groupBy("polygon", "ring").agg(
            expr("min(lowest) AS ring_lowest"),
            expr("abs(sum(swept_sq_m)) AS ring_sq_m"),
        )
    )
    polygons = rings.groupBy("polygon").agg(
        expr("min(ring_lowest) AS polygon_lowest"), expr("count(*) - 1 AS hole_count")
    )
    return lookup_join(
        pieces, lookup_join(rings, polygons, ["polygon"]), ["polygon", "ring"]
    ).selectExpr(
        "area_id",
        "xxhash64(area_id, polygon_lowest) AS polygon_id",
        "hole_count",
        "xxhash64(area_id, ring_lowest) AS ring_id",
        "ring_lowest <> polygon_lowest AS is_hole",
        "ring_sq_m",
        "piece_id",
        "next_piece_id",
        "wkt",
    )


def _build_scanner(
    radius: float, scanlines_per_radius: int, tile_size_m: float
) -> outlines.ScanlineConfig:
    spacing = radius / scanlines_per_radius
    return outlines.ScanlineConfig(
        radius, spacing, max(round(tile_size_m / spacing), 1)
    )


def _split_out_of_bounds(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    segments = materialize(segments.selectExpr("area_id", *COORDINATES).distinct())
    is_in_bounds = greatest(*map(F.abs, COORDINATES)) <= MAX_COORDINATE_M
    return segments.where(is_in_bounds), segments.where(~is_in_bounds)


def _strip_areas(out_of_bounds: DataFrame, radius: float) -> DataFrame:
    """Return each strip's area minus its overlap with the previous strip from the same vertex."""
    is_first_farther = "hypot(x1, y1) > hypot(x2, y2)"
    width = double(2 * radius)
    window_spec = "OVER (PARTITION BY area_id, far_x, far_y ORDER BY angle)"
    return (
        out_of_bounds.selectExpr(
            "area_id",
            f"{_LENGTH} AS length",
            *(
                f"IF({is_first_farther}, {axis}1, {axis}2) AS far_{axis}"
                for axis in "xy"
            ),
            *(f"IF({is_first_farther}, {axis}2, {axis}1) AS {axis}" for axis in "xy"),
        )
        .selectExpr(
            "*", "hypot(far_x, far_y) AS away", "far_x / away AS u", "far_y / away AS v"
        )
        .selectExpr("*", "atan2(v * x - u * y, away - u * x - v * y) AS angle")
        .selectExpr(
            "*",
            f"angle - lag(angle) {window_spec} AS apart",
            f"lag(length) {window_spec} AS other",
        )
        .selectExpr("*", f"least(length, other, try_divide({width}, apart)) AS shared")
        .selectExpr(
            "area_id",
            f"{width} * length + coalesce("
            f"shared * (shared * apart / 2 - {width}), pi() * {double(radius**2)})",
        )
    )


def _strip_outlines(out_of_bounds: DataFrame, radius: float) -> DataFrame:
    corners = (
        f"concat(x{endpoint} {sign} dx, ' ', y{endpoint} {sign} dy)"
        for endpoint, sign in ("1-", "2-", "2+", "1+", "1-")
    )
    id_cols = ("polygon_id", "ring_id", "piece_id", "next_piece_id")
    return (
        out_of_bounds.where(f"{_LENGTH} > 0")
        .selectExpr(
            "*",
            f"(y1 - y2) / {_LENGTH} * {double(radius)} AS dx",
            f"(x2 - x1) / {_LENGTH} * {double(radius)} AS dy",
        )
        .selectExpr(
            "area_id",
            *(
                f"xxhash64(area_id, {', '.join(COORDINATES)}) AS {name}"
                for name in id_cols
            ),
            "0L AS hole_count",
            "false AS is_hole",
            f"{double(2 * radius)} * {_LENGTH} AS ring_sq_m",
            f"concat('LINESTRING (', concat_ws(', ', {', '.join(corners)}), ')') AS wkt",
        )
    )


def _group_by_tile(
    segments: DataFrame, scan_config: outlines.ScanlineConfig
) -> GroupedData:
    tile_width = double(scan_config.lines * scan_config.spacing)
    tile_segments = explode_to_cells(
        segments, tile_width, scan_config.radius + scan_config.spacing
    ).selectExpr(
        "area_id", *(f"cell_{axis} AS sheet_{axis}" for axis in "xy"), *COORDINATES
    )
    # Rows are small but expensive to process, so their partitions must not be coalesced by size.
    num_partitions = shuffle_partitions(segments.sparkSession)
    return (
        _prune_dense_tiles(tile_segments, scan_config)
        .repartition(num_partitions, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
    )


def _prune_dense_tiles(
    tile_segments: DataFrame, scan_config: outlines.ScanlineConfig
) -> DataFrame:
    """Split skewed tiles across tasks, each dropping segments whose buffers the others cover."""
    slicing = find_slicing(tile_segments, _TILE_KEYS, COORDINATES)
    if slicing is None:
        return tile_segments
    sliced = slicing.assign(tile_segments, COORDINATES)
    slice_groups = sliced.where("is_sliced").groupBy(*_TILE_KEYS, "slice")
    pruned = slice_groups.applyInArrow(
        lambda group: outlines.prune_segments(scan_config, group), sliced.schema
    )
    return (
        sliced.where("NOT is_sliced").union(pruned).selectExpr(*tile_segments.columns)
    )

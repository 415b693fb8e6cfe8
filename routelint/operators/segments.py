"""Explode shapes into vertex, segment and path rows. None of these transformations shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from routelint.functions.shapes import PATHS, is_segment
from routelint.functions.values import all_finite

COORDINATES = ("x1", "y1", "x2", "y2")


def vertex_windows(lines: DataFrame, *keep_cols: str, outer: bool = False) -> DataFrame:
    """Return one row per vertex after the first, with its 1-based ``vertex_no`` and neighbours.

    The vertices are the structs ``before``, ``vertex`` and ``after`` (null for the last vertex).
    With ``outer``, a line with fewer than two vertices yields one row with all four columns null.
    """
    return _windows(lines, keep_cols, ["before", "vertex", "after"], outer)


def segments(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per segment, with x1, y1, x2, y2 and the ``keep_cols`` expressions.

    The expressions may reference the line's columns, the segment's endpoints ``before`` and
    ``vertex``, and the latter's ``vertex_no``.
    """
    attribute_cols = [column for column in lines.columns if column != "shape"]
    vertex_pairs = _windows(lines, attribute_cols, ["before", "vertex"]).where(
        is_segment("before", "vertex")
    )
    coordinate_aliases = zip(
        ("before.x", "before.y", "vertex.x", "vertex.y"), COORDINATES
    )
    return vertex_pairs.selectExpr(
        *keep_cols, *(f"{expr} AS {name}" for expr, name in coordinate_aliases)
    )


def point_segments(points: DataFrame, *keep_cols: str) -> DataFrame:
    """Convert points with finite x and y to zero-length segments."""
    finite_points = points.where(all_finite("x", "y"))
    return finite_points.selectExpr(
        *keep_cols, "x AS x1", "y AS y1", "x AS x2", "y AS y2"
    )


def paths(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per path, with its endpoints and their positions ``first_no``, ``last_no``."""
    paths_expr = f"""
        transform({PATHS}, p -> named_struct(
            'first_no', p.first_no, 'first_vertex', shape[p.first_no - 1],
            'last_no', p.last_no, 'last_vertex', shape[p.last_no - 1]))"""
    return lines.selectExpr(*keep_cols, f"inline({paths_expr})")


def path_ends(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``vertex_no``, ``x`` and ``y`` for each endpoint of paths with at least two vertices."""
    endpoint_structs = ", ".join(
        f"named_struct('vertex_no', {end}_no, 'x', {end}_vertex.x, 'y', {end}_vertex.y)"
        for end in ("first", "last")
    )
    multi_vertex_paths = paths(lines, *keep_cols).where("first_no < last_no")
    return multi_vertex_paths.selectExpr(
        *keep_cols, f"inline(array({endpoint_structs}))"
    )


def _windows(
    lines: DataFrame,
    keep_cols: Sequence[str],
    vertex_cols: Sequence[str],
    outer: bool = False,
) -> DataFrame:
    """Explode each shape into sliding windows with one vertex per name in ``vertex_cols``."""
    shifted_arrays = ", ".join(
        f"slice(shape, {n + 1}, size(shape) - 1)" for n in range(len(vertex_cols))
    )
    has_window = "array_size(shape) > 1"
    if outer:
        explode_expr = (
            f"posexplode_outer(IF({has_window}, arrays_zip({shifted_arrays}), NULL))"
        )
    else:
        lines = lines.where(has_window)
        explode_expr = f"posexplode(arrays_zip({shifted_arrays}))"
    windows = lines.selectExpr("*", f"{explode_expr} AS (index, vertices)")
    vertex_exprs = (
        f"vertices.`{position}` AS {name}" for position, name in enumerate(vertex_cols)
    )
    return windows.selectExpr(*keep_cols, "index + 2 AS vertex_no", *vertex_exprs)

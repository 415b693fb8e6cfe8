"""Linear referencing: converting measures along a route into map coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from routelint.functions.shapes import VERTEX_COUNT
from routelint.functions.values import all_finite
from routelint.kernels.intervals import clip_segments, index_measures, index_segments
from routelint.operators.joins import salted_lookup_join
from routelint.operators.search import count_at_most

_ENDS = ("from", "to")

_SEGMENTS_SCHEMA = """
    ARRAY<STRUCT<reached: DOUBLE, ahead: DOUBLE, start: INT,
        x1: DOUBLE, y1: DOUBLE, m1: DOUBLE, x2: DOUBLE, y2: DOUBLE, m2: DOUBLE>>"""
_SHAPE_SCHEMA = "ARRAY<STRUCT<path_no: INT, x: DOUBLE, y: DOUBLE, m: DOUBLE>>"


def locate_measures(events: DataFrame, routes: DataFrame) -> DataFrame:
    """Locate each event's two measures on the route with its route_id and the lowest objectid.

    A measure is located on the first segment whose measures increase and contain it. Adds
    route_objectid, the route's ``shape`` and, for ``from`` and ``to``, the coordinates ``<end>_x``,
    ``<end>_y`` and the index ``<end>_start`` of the segment's first vertex, all null if no segment
    matches. Each route is indexed once, so an event costs two binary searches regardless of route
    length.
    """
    index_udf = arrow_udf(index_measures, "ARRAY<STRUCT<low: DOUBLE, start: INT>>")
    joined, max_vertices = _with_route(
        events, routes, "shape", index_udf("shape").alias("stretches")
    )
    indexed = count_at_most(
        joined,
        "stretches",
        2 * max_vertices,
        field="low",
        **{f"{end}_stretch": f"{end}_measure" for end in _ENDS},
    ).selectExpr(
        "*",
        *(f"get(stretches, {end}_stretch - 1).start AS {end}_start" for end in _ENDS),
    )
    located = indexed.selectExpr(
        "*", *(_interpolate_sql(end, axis) for end in _ENDS for axis in "xy")
    )
    return located.drop("stretches", "from_stretch", "to_stretch")


def extract_event_shapes(
    events: DataFrame, routes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Extract each event's geometry from the route with its route_id and the lowest objectid.

    Adds route_objectid and ``shape``: the route clipped to the event's measure range, in vertex
    order, with a new path wherever the route has a gap or leaves that range. The shape is null if
    nothing is in range, or if the measures are equal or not finite. Two binary searches find the
    first and last relevant segments, so a short event on a long route stays cheap.
    """
    is_valid_range = (
        f"{all_finite('from_measure', 'to_measure')} AND from_measure <> to_measure"
    )
    ranges = events.selectExpr(
        "*",
        f"IF({is_valid_range}, least(from_measure, to_measure), NULL) AS low",
        f"IF({is_valid_range}, greatest(from_measure, to_measure), NULL) AS high",
    )
    index_udf = arrow_udf(index_segments, _SEGMENTS_SCHEMA)
    indexed, max_vertices = _with_route(
        ranges, routes, index_udf("shape").alias("segments"), how=how
    )
    indexed = count_at_most(
        indexed, "segments", max_vertices, field="reached", passed="low"
    )
    indexed = count_at_most(
        indexed, "segments", max_vertices, field="ahead", begun="high"
    )
    passthrough_columns = (*events.columns, "route_objectid")
    slice_expr = "slice(segments, passed + 1, greatest(begun - passed, 0))"
    # The generator slices inside the join's codegen loop, avoiding a full route copy per event.
    sliced = indexed.selectExpr(
        *passthrough_columns, "low", "high", f"explode(array({slice_expr})) AS near"
    )
    clip_udf = arrow_udf(clip_segments, _SHAPE_SCHEMA)
    return sliced.select(
        *passthrough_columns, clip_udf("near", "low", "high").alias("shape")
    )


def _with_route(
    events: DataFrame, routes: DataFrame, *columns: Column | str, how: str = "inner"
) -> tuple[DataFrame, int]:
    """Return the events joined to their route's ``columns``, and the maximum route vertex count."""
    routes = routes.selectExpr("route_id", "objectid AS route_objectid", "shape")
    sizes = routes.selectExpr(
        f"max({VERTEX_COUNT}) AS most", f"sum({VERTEX_COUNT} + 1) AS total"
    )
    vertex_stats = sizes.fillna(0).first()
    # Spark also applies this window group limit before the shuffle, so route_id skew is harmless.
    rank_expr = (
        "row_number() OVER (PARTITION BY route_id ORDER BY route_objectid) AS rank"
    )
    deduplicated = routes.selectExpr("*", rank_expr).where("rank = 1")
    route_lookup = deduplicated.select("route_id", "route_objectid", *columns)
    return (
        salted_lookup_join(events, route_lookup, vertex_stats.total, "route_id", how),
        vertex_stats.most,
    )


def _interpolate_sql(end: str, axis: str) -> str:
    p = f"shape[{end}_start]"
    q = f"shape[{end}_start + 1]"
    fraction = f"({end}_measure - {p}.m) / ({q}.m - {p}.m)"
    return f"{p}.{axis} + {fraction} * ({q}.{axis} - {p}.{axis}) AS {end}_{axis}"

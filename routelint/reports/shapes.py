"""Vertex spacing statistics and geometry simplification for routes."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from routelint.config import MAX_VERTICES
from routelint.functions.planar import Segment, distance
from routelint.functions.shapes import VERTEX_COUNT
from routelint.functions.values import double, all_finite
from routelint.kernels.thinning import get_retained_vertex_positions
from routelint.operators.segments import segments

# The relative rank error of approx_percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def segment_length_percentiles(
    routes: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate segment length percentiles per roadway type using mergeable sketches."""
    fractions_sql = ", ".join(double(percentile / 100) for percentile in percentiles)
    length_expr = distance(*Segment.of())
    percentile_array_expr = f"array({', '.join(map(str, percentiles))})"
    approx_lengths_expr = f"approx_percentile({length_expr}, array({fractions_sql}), {PERCENTILE_ACCURACY})"
    return (
        segments(routes, "roadway_type")
        .groupBy("roadway_type")
        .agg(
            expr("count(*) AS segment_count"), expr(f"{approx_lengths_expr} AS lengths")
        )
        .selectExpr("*", f"posexplode({percentile_array_expr}) AS (position, percent)")
        .selectExpr(
            "roadway_type", "percent", "segment_count", "lengths[position] AS length_m"
        )
    )


def simplify_dense(
    routes: DataFrame, tolerance_m: float, max_vertices: int = MAX_VERTICES
) -> DataFrame:
    """Simplify the ``shape`` of routes exceeding ``max_vertices``, within ``tolerance_m`` metres."""

    @arrow_udf("ARRAY<INT>")
    def retained_positions_udf(shapes: pa.Array) -> pa.Array:
        return get_retained_vertex_positions(shapes, tolerance_m)

    dense_routes = routes.where(
        f"{VERTEX_COUNT} > {max_vertices} AND forall(shape, v -> {all_finite('v.x', 'v.y')})"
    )
    return dense_routes.withColumn(
        "kept_vertex_nos", retained_positions_udf("shape")
    ).selectExpr(
        "objectid",
        "route_id",
        f"{VERTEX_COUNT} AS vertex_count",
        "kept_vertex_nos",
        "transform(kept_vertex_nos, no -> shape[no - 1]) AS shape",
    )

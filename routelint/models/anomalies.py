"""Rank routes by how far their geometry and measures deviate from those of their roadway type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelint.config import METRES_PER_MILE
from routelint.functions.planar import Point, distance
from routelint.functions.shapes import corner_angle, is_segment
from routelint.functions.values import double, all_finite
from routelint.operators.joins import lookup_join
from routelint.operators.ordered import OrderedGroups
from routelint.operators.segments import vertex_windows
from routelint.sources.workspace import materialize

_BBOX_DIAGONAL = """
    hypot(max(greatest(before.x, vertex.x)) - min(least(before.x, vertex.x)),
        max(greatest(before.y, vertex.y)) - min(least(before.y, vertex.y)))"""

# Log-scaled route features, aggregated over segments, and the defects that each one detects.
FEATURES = {
    # Abnormally short or long routes.
    "length": "ln(1 + sum(step_m))",
    # Zigzags and backtracking.
    "detour": f"ln((1 + sum(step_m)) / (1 + {_BBOX_DIAGONAL}))",
    # Vertices that are far too dense or too sparse.
    "vertex_spacing": "ln(0.1 + avg(step_m))",
    # Spikes and misplaced vertices.
    "longest_segment": "ln((1 + max(step_m)) / (1 + avg(step_m)))",
    # Jitter with no angle sharp enough to count as a cutback.
    "turning": "ln(10 + avg(180 - angle))",
    # Measures in the wrong unit, or stale after a geometry change.
    "measure_scale": "ln((1 + sum(abs(measured_m))) / (1 + sum(measured_step_m)))",
    # Measures that jump or stay constant along the route.
    "measure_jump": "ln(0.1 + max(abs(measured_m - step_m)) / (1 + sum(step_m)))",
}

# Prevents a feature with near-zero variance within a type from amplifying noise into anomalies.
MIN_SPREAD = 0.1

# The middle 80% of a normal distribution spans this many standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563


def rank_anomalies(routes: DataFrame, flagged: DataFrame) -> DataFrame:
    """Return each route's ``anomaly_score``, ``rank_in_type`` and top feature (``top_trait``).

    Each feature is converted to a robust z-score around the median for the route's type, and the
    anomaly score is the L2 norm of those z-scores; routes without segments score 0. ``is_flagged``
    marks the objectids in ``flagged``, so callers can filter for defects that no rule reports.
    """
    features = materialize(_extract_features(routes))
    percentiles = features.groupBy("roadway_type").agg(
        *(
            F.expr(f"approx_percentile({name}, array(0.1, 0.5, 0.9)) AS {name}_norm")
            for name in FEATURES
        )
    )
    z_scores = [
        f"coalesce(({name} - {name}_norm[1]) / greatest(({name}_norm[2] - {name}_norm[0])"
        f" / {double(_NORMAL_INTERDECILE_RANGE)}, {double(MIN_SPREAD)}), 0D) AS {name}"
        for name in FEATURES
    ]
    z_score_structs = ", ".join(
        f"named_struct('size', abs({name}), 'trait', '{name}', 'signed', {name})"
        for name in FEATURES
    )
    scores = (
        lookup_join(features, percentiles, ["roadway_type"], "left", match_nulls=True)
        .selectExpr("objectid", *z_scores)
        .selectExpr(
            "objectid",
            f"sqrt({' + '.join(f'{name} * {name}' for name in FEATURES)}) AS score",
            f"greatest({z_score_structs}) AS top",
        )
    )
    route_cols = ("objectid", "route_id", "roadway_type")
    scored = materialize(
        routes.join(scores, "objectid", "left")
        .join(flagged.groupBy("objectid").count(), "objectid", "left")
        .selectExpr(
            *route_cols, "-coalesce(score, 0D) AS normality", "top", "count AS flags"
        )
    )
    groups = OrderedGroups.of(scored, ["roadway_type"], ["normality", "objectid"])
    return groups.preceding(odder=("sum", "1")).rows.selectExpr(
        *route_cols,
        "-normality AS anomaly_score",
        "coalesce(odder, 0) + 1 AS rank_in_type",
        "top.trait AS top_trait",
        "top.signed AS top_deviation",
        "flags IS NOT NULL AS is_flagged",
    )


def _extract_features(routes: DataFrame) -> DataFrame:
    measure_delta = f"(vertex.m - before.m) * {double(METRES_PER_MILE)}"
    return (
        vertex_windows(routes, "objectid", "roadway_type")
        .where(is_segment("before", "vertex"))
        .selectExpr(
            "*",
            f"{distance(Point.of('before'), Point.of('vertex'))} AS step_m",
            f"{corner_angle('before', 'vertex', 'after')} AS angle",
            f"IF({all_finite(measure_delta)}, {measure_delta}, NULL) AS measured_m",
        )
        .selectExpr("*", "IF(measured_m IS NULL, NULL, step_m) AS measured_step_m")
        .groupBy("objectid", "roadway_type")
        .agg(
            *(
                F.expr(f"IF({all_finite(expr)}, {expr}, NULL) AS {name}")
                for name, expr in FEATURES.items()
            )
        )
    )

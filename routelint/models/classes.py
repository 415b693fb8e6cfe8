"""Predict the roadway type and functional class of active routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from routelint.config import EVENT_LAYERS, ROADWAY_TYPES
from routelint.functions.planar import Point, distance
from routelint.functions.shapes import LENGTH, VERTEX_COUNT
from routelint.models.crossfit import DEFAULT_MAX_CLASSES, cross_predict, log2_bucket
from routelint.operators.joins import lookup_join

KNOWN_TYPE = f"IF(roadway_type IN {ROADWAY_TYPES}, roadway_type, NULL)"

_ENDPOINT_DISTANCE = distance(
    Point.of("get(shape, 0)"), Point.of("try_element_at(shape, -1)")
)

_ROUTE_FEATURES = {
    "signing": "hash(signing)",
    "is_numbered": "route_number <> ''",
    "has_suffix": "route_suffix <> ''",
    "qualifier": "route_qualifier",
    "is_parkway": "parkway_flag = 'T'",
    "feature": "roadway_feature",
    "direction": "ascii(direction)",
    "vertices": log2_bucket(VERTEX_COUNT),
    "span": log2_bucket(_ENDPOINT_DISTANCE),
    "bend": log2_bucket(f"try_divide({LENGTH}, {_ENDPOINT_DISTANCE}) - 0.999"),
}

# Event layers that are predictive of functional class; the municipality code is not.
_FEATURE_LAYERS = sorted(set(EVENT_LAYERS) - {"functional_class", "municipality"})


def suggest_roadway_types(routes: DataFrame) -> DataFrame:
    """Predict each route's type, training only on other roadways and defaulting to local road."""
    roadway_key = "coalesce(dot_id, string(objectid))"
    predictions = cross_predict(
        routes, KNOWN_TYPE, roadway_key, _ROUTE_FEATURES, "objectid", "roadway_type"
    )
    return predictions.fillna(
        {"predicted": ROADWAY_TYPES[0], "confidence": 0.0}
    ).selectExpr(
        "objectid",
        "roadway_type",
        "predicted AS predicted_type",
        "confidence",
        "NOT roadway_type <=> predicted AS is_suspect",
    )


def suggest_functional_classes(
    routes: DataFrame, events: DataFrame, max_classes: int = DEFAULT_MAX_CLASSES
) -> DataFrame:
    """Return each route's most frequent recorded class and its out-of-fold predicted class."""
    known_classes = (
        events.where("layer = 'functional_class' AND event_value IS NOT NULL")
        .groupBy("route_id", "event_value")
        .count()
        .groupBy("route_id")
        .agg(expr("min(struct(-count, event_value)).event_value AS known_class"))
    )
    mean_exprs = [
        expr(f"avg(IF(layer = '{layer}', event_value, NULL)) AS {layer}")
        for layer in _FEATURE_LAYERS
    ]
    layer_means = (
        events.where(col("layer").isin(_FEATURE_LAYERS))
        .groupBy("route_id")
        .agg(*mean_exprs)
    )
    enriched_routes = lookup_join(
        routes,
        known_classes.join(layer_means, "route_id", "full"),
        ["route_id"],
        "left",
    )
    features = {
        **_ROUTE_FEATURES,
        "roadway_type": "roadway_type",
        **{layer: f"rint({layer})" for layer in _FEATURE_LAYERS},
    }
    passthrough_cols = "objectid", "known_class"
    predictions = cross_predict(
        enriched_routes,
        "known_class",
        "route_id",
        features,
        *passthrough_cols,
        max_classes=max_classes,
    )
    return predictions.selectExpr(*passthrough_cols, "predicted AS predicted_class")

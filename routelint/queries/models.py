"""Model-based predictions and anomaly rankings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from routelint.checks.features import get_feature_rule_ids, find_feature_violations
from routelint.checks.ranges import DATE_RULE_IDS
from routelint.config import AS_OF
from routelint.models import anomalies, classes
from routelint.models.crossfit import DEFAULT_MAX_CLASSES
from routelint.plans.scoring import save_suggestions, score_later_records
from routelint.sources.tables import Tables, read_active
from routelint.sources.workspace import resolve_output_folder


def predict_exceptions(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2014, 9, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Score how likely each recent finding is to be an accepted exception, to prioritize real errors."""
    output_folder = resolve_output_folder(spark, output_dir, "exception-model")
    scored_records = score_later_records(Tables(spark, data_dir), cutoff, output_folder)
    return scored_records.select("record_id", "rule_id", "exception_score")


def predict_roadway_type(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each active route's roadway type from its shape and other attributes."""
    output_folder = resolve_output_folder(spark, output_dir, "roadway-types")
    suggestions = classes.suggest_roadway_types(
        read_active(spark, data_dir, "milepoint", as_of)
    )
    return save_suggestions(
        suggestions, classes.KNOWN_TYPE, "predicted_type", output_folder
    )


def predict_functional_class(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    max_classes: int = DEFAULT_MAX_CLASSES,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each active route's functional class, to fill missing values and flag suspect ones.

    Only the ``max_classes`` most frequent codes can be predicted. A warning reports the number
    of routes with other codes.
    """
    output_folder = resolve_output_folder(spark, output_dir, "functional-classes")
    routes = read_active(spark, data_dir, "milepoint", as_of)
    events = read_active(spark, data_dir, "route_event", as_of)
    suggestions = classes.suggest_functional_classes(routes, events, max_classes)
    return save_suggestions(
        suggestions, "known_class", "predicted_class", output_folder
    )


def route_shape_anomalies(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank active routes by how anomalous their shape and measures are for their roadway type."""
    routes = read_active(spark, data_dir, "milepoint", as_of)
    shape_rule_ids = set(get_feature_rule_ids("milepoint", as_of)) - set(
        DATE_RULE_IDS["milepoint"]
    )
    violations = find_feature_violations(routes, "milepoint", shape_rule_ids, as_of)
    return anomalies.rank_anomalies(routes, violations)

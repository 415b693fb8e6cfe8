"""Predict which findings are likely to be accepted as exceptions rather than fixed."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routelint.operators.joins import lookup_join
from routelint.sources.workspace import materialize

# The model's only inputs. A record's outcome, closing time and notes are excluded.
FEATURE_COLUMNS = ("rule_id", "origin_table", "severity", "roadway_type")

NUM_HASH_FEATURES = 4096


def with_roadway_type(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the roadway_type of each record's route, matched by objectid or else by route_id."""
    types_by_objectid = routes.selectExpr(
        "'milepoint' AS origin_table",
        "objectid AS orig_objectid",
        "roadway_type AS own_type",
    )
    types_by_route_id = routes.groupBy("route_id").agg(
        expr("min_by(roadway_type, objectid) AS route_type")
    )
    joined = lookup_join(
        records, types_by_objectid, ["origin_table", "orig_objectid"], "left"
    )
    return lookup_join(joined, types_by_route_id, ["route_id"], "left").selectExpr(
        *records.columns, "coalesce(own_type, route_type) AS roadway_type"
    )


def count_labelled_records(records: DataFrame) -> DataFrame | None:
    """Count resolved records by features and ``label``; return ``None`` unless both labels occur."""
    label_counts = materialize(
        records.where("review_status IN ('exception', 'fixed')")
        .groupBy(*FEATURE_COLUMNS, expr("double(review_status = 'exception') AS label"))
        .count()
    )
    return (
        label_counts
        if label_counts.selectExpr("min(label) < max(label)").first()[0]
        else None
    )


def fit(label_counts: DataFrame) -> PipelineModel:
    """Fit a logistic regression, treating every feature as categorical."""
    hasher = FeatureHasher(
        inputCols=FEATURE_COLUMNS,
        categoricalCols=FEATURE_COLUMNS,
        numFeatures=NUM_HASH_FEATURES,
        outputCol="features",
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=25, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(label_counts)


def score(model: PipelineModel | None, records: DataFrame) -> DataFrame:
    """Add ``exception_score``, the probability of being accepted, or 0.5 if there is no model."""
    if model is None:
        return records.selectExpr("*", "0.5D AS exception_score")
    probability = vector_to_array("probability")[1].alias("exception_score")
    return model.transform(records).select(*records.columns, probability)


def area_under_roc(model: PipelineModel, label_counts: DataFrame) -> float:
    """Return the count-weighted ROC AUC for separating exceptions from fixed findings."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="exception_score", weightCol="count"
    )
    return evaluator.evaluate(score(model, label_counts))

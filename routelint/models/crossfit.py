"""Grouped out-of-fold classification: each row is scored by a model trained on other groups."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from routelint.session import run_concurrently
from routelint.sources.workspace import materialize

log = logging.getLogger(__name__)

FOLDS = 4
TREE_DEPTH = 7

# Tree size grows with the number of classes, so guard against high-cardinality label columns.
DEFAULT_MAX_CLASSES = 1_000

# Sentinel for a feature value that is null or not a number.
_UNKNOWN = -1000


def log2_bucket(value: str) -> str:
    """Return SQL that buckets a positive value on a log2 scale, so similar rows become equal."""
    return f"floor(log2({value}))"


def cross_predict(
    df: DataFrame,
    label: str,
    group_key: str,
    features: Mapping[str, str],
    *passthrough_cols: str,
    max_classes: int = DEFAULT_MAX_CLASSES,
) -> DataFrame:
    """Return ``passthrough_cols`` with the out-of-fold ``predicted`` class and its ``confidence``.

    ``label`` is a nullable integer, and ``features`` are low-cardinality numeric expressions.
    Groups are assigned to folds, and each fold is scored by a decision tree fitted on the others.
    Identical examples are aggregated into one weighted row, so training passes scan a small table.
    Both outputs are null when there is no training data. Only the ``max_classes`` most frequent
    labels are learned; rows with other labels are still scored, and counted in a warning.
    """
    features_sql = ", ".join(
        f"coalesce(double({expr}), {_UNKNOWN})" for expr in features.values()
    )
    examples = materialize(
        df.selectExpr(
            *passthrough_cols,
            f"{label} AS class",
            f"xxhash64({group_key}) AS lot",
            f"array({features_sql}) AS inputs",
        )
    )
    class_stats = (
        examples.where("class IS NOT NULL")
        .groupBy("class")
        .agg(
            F.expr("count(*) AS examples"), F.expr("array(min(lot), max(lot)) AS lots")
        )
        .orderBy(desc("examples"), "class")
        .take(max_classes)
    )
    if len(class_stats) == max_classes:
        n_training = sum(row.examples for row in class_stats)
        if n_excluded := examples.where("class IS NOT NULL").count() - n_training:
            log.warning(
                "%d rows have labels beyond max_classes=%d", n_excluded, max_classes
            )
    group_hashes = sorted(
        {group_hash for row in class_stats for group_hash in row.lots}
    )
    null_prediction_cols = (
        *passthrough_cols,
        "int(NULL) AS predicted",
        "double(NULL) AS confidence",
    )
    if not group_hashes:
        return examples.selectExpr(*null_prediction_cols)
    classes = f"array({', '.join(str(value) for value in sorted(row[0] for row in class_stats))})"
    # Pin two labelled groups to different folds so each fold has training data even when few groups
    # are labelled. If only one group is labelled, it gets a fold to itself.
    default_fold_sql = f"pmod(lot, {FOLDS})" if len(group_hashes) > 1 else "1"
    fold_sql = f"CASE lot WHEN {group_hashes[0]} THEN 0 WHEN {group_hashes[-1]} THEN 1 ELSE {default_fold_sql} END"
    examples = examples.selectExpr("*", f"{fold_sql} AS fold")
    weighted_examples = materialize(
        examples.where(f"array_contains({classes}, class)")
        .groupBy(
            "fold", "inputs", F.expr(f"array_position({classes}, class) - 1 AS label")
        )
        .count()
    ).withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": max(len(class_stats), 2)}}
    )

    def predict_fold(fold: int) -> DataFrame:
        held_out = examples.where(f"fold = {fold}")
        if fold == 0 and len(group_hashes) == 1:
            return held_out.selectExpr(*null_prediction_cols)
        tree = DecisionTreeClassifier(weightCol="count", maxDepth=TREE_DEPTH, seed=fold)
        model = tree.fit(_with_features(weighted_examples.where(f"fold <> {fold}")))
        predictions = model.transform(_with_features(held_out))
        return predictions.withColumn(
            "shares", vector_to_array("probability")
        ).selectExpr(
            *passthrough_cols,
            f"{classes}[int(prediction)] AS predicted",
            "array_max(shares) AS confidence",
        )

    fold_predictions = run_concurrently(
        df.sparkSession, [partial(predict_fold, fold) for fold in range(FOLDS)]
    )
    return reduce(DataFrame.union, fold_predictions)


def accuracy_by_class(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return the labelled row count and prediction accuracy for each known class."""
    return (
        predictions.where(f"{label_col} IS NOT NULL")
        .groupBy(F.expr(f"{label_col} AS known"))
        .agg(
            F.expr("count(*) AS routes"),
            F.expr(f"avg(int({label_col} <=> {prediction_col})) AS agreement"),
        )
    )


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("inputs"))

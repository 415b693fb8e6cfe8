"""Run the models and save their results and evaluation metrics."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from routelint.functions.values import timestamp_literal
from routelint.models import exceptions
from routelint.models.crossfit import accuracy_by_class
from routelint.sources.outputs import SnapshotTable
from routelint.sources.small import literal_table
from routelint.sources.tables import Tables
from routelint.sources.workspace import materialize

log = logging.getLogger(__name__)


def score_later_records(tables: Tables, cutoff: datetime, output_dir: str) -> DataFrame:
    """Train on the records created before ``cutoff``, and score those created at or after it.

    The model is saved under ``<output_dir>/models``. Its path and its area under the ROC curve on
    the holdout records are reported in ``<output_dir>/quality``.
    """
    records = exceptions.with_roadway_type(tables["review_record"], tables["milepoint"])
    records = materialize(
        records.select(
            "record_id", "created_at", "review_status", *exceptions.FEATURE_COLUMNS
        )
    )
    holdout = records.where(f"created_at >= {timestamp_literal(cutoff)}")
    model, report = None, {}
    training = exceptions.count_labelled_records(
        records.where(f"created_at < {timestamp_literal(cutoff)}")
    )
    if training is not None:
        path = f"{output_dir}/models/{uuid.uuid4().hex}"
        exceptions.fit(training).save(path)
        # Reload the model to avoid serializing its training summary and session into every task.
        model = PipelineModel.load(path)
        report = {"model_path": path, "area_under_roc": _evaluate_auc(model, holdout)}
    log.info("exception model: %s", report or "nothing to learn from")
    SnapshotTable(tables.spark, f"{output_dir}/quality").replace(
        literal_table(
            tables.spark, [report], "model_path STRING, area_under_roc DOUBLE"
        )
    )
    return exceptions.score(model, holdout)


def load_exception_model(spark: SparkSession, output_dir: str) -> PipelineModel | None:
    """Load the model from the last completed run, or return None if it had no training data."""
    path = SnapshotTable(spark, f"{output_dir}/quality").read().first().model_path
    return PipelineModel.load(path) if path else None


def save_suggestions(
    suggestions: DataFrame, label_col: str, prediction_col: str, output_dir: str
) -> DataFrame:
    """Write ``suggestions`` and their per-class accuracy (``agreement``) under ``output_dir``."""
    spark = suggestions.sparkSession
    saved = SnapshotTable(spark, f"{output_dir}/suggestions").replace(suggestions)
    report = SnapshotTable(spark, f"{output_dir}/agreement")
    class_metrics = report.replace(accuracy_by_class(saved, label_col, prediction_col))
    summary = class_metrics.selectExpr(
        "count(*)", "sum(routes * agreement) / sum(routes)"
    ).first()
    log.info("%d known classes, agreement %s", *summary)
    return saved


def _evaluate_auc(model: PipelineModel, records: DataFrame) -> float | None:
    labelled = exceptions.count_labelled_records(records)
    return None if labelled is None else exceptions.area_under_roc(model, labelled)

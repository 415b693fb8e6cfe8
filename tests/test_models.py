"""Test model accuracy on held-out rows and guard against label leakage."""

import random
from datetime import datetime

import numpy as np
import pytest

from routelint.plans.scoring import load_exception_model
from routelint.queries import models
from routelint.sources.outputs import SnapshotTable
from routelint.sources.tables import read_table
from tests.support.compare import collect_sorted_rows
from tests.support.rows import make_event, make_record, route, shape

LATER_DATE = datetime(2014, 10, 1)


def test_exception_model_meets_auc_threshold_on_holdout(spark, medium_dir, tmp_path):
    scores = models.predict_exceptions(spark, medium_dir, output_dir=tmp_path)
    records = read_table(spark, medium_dir, "review_record").where(
        "created_at >= '2014-09-01'"
    )
    scored = scores.join(
        records.select("record_id", "review_status"), "record_id"
    ).toPandas()
    assert len(scored) == records.count() == scores.count()
    exception_scores, fixed_scores = (
        scored.exception_score[scored.review_status == status].to_numpy()
        for status in ("exception", "fixed")
    )
    auc = (np.sign(exception_scores[:, None] - fixed_scores).mean() + 1) / 2
    assert auc >= 0.8
    metrics = SnapshotTable(spark, tmp_path / "quality").read().first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.01)
    assert load_exception_model(spark, tmp_path) is not None


def test_training_excludes_records_after_cutoff(spark, make_data):
    records = [
        make_record(1, "V5", 1, review_status="fixed"),
        make_record(2, "V5", 1, review_status="exception", created_at=LATER_DATE),
    ]
    scores = models.predict_exceptions(spark, make_data(review_record=records))
    assert collect_sorted_rows(scores) == [(2, "V5", 0.5)]


def test_roadway_type_model_meets_accuracy_threshold(spark, medium_dir, tmp_path):
    predictions = models.predict_roadway_type(
        spark, medium_dir, output_dir=tmp_path
    ).toPandas()
    assert (~predictions.is_suspect).mean() >= 0.9
    assert predictions.confidence.between(0, 1).all()
    report = SnapshotTable(spark, tmp_path / "agreement").read()
    assert collect_sorted_rows(report.select("known")) == [(1,), (2,), (3,), (5,)]


def test_functional_class_model_beats_majority_baseline(spark, medium_dir):
    predictions = models.predict_functional_class(spark, medium_dir).toPandas()
    labelled = predictions.dropna(subset="known_class")
    baseline_accuracy = labelled.known_class.value_counts(normalize=True).max()
    assert (
        labelled.known_class == labelled.predicted_class
    ).mean() >= baseline_accuracy + 0.4


def test_roadway_type_label_does_not_leak_within_roadway(spark, make_data):
    routes = [
        route(1, dot_id="000001", roadway_type=3, signing="SR"),
        route(2, dot_id="000001", roadway_type=3, signing="SR"),
        route(3, roadway_type=5),
    ]
    for input_routes, expected in ((routes, [5, 5, 3]), (routes[:2], [1, 1])):
        predictions = models.predict_roadway_type(
            spark, make_data(milepoint=input_routes)
        )
        assert [row[2] for row in collect_sorted_rows(predictions)] == expected


def test_functional_class_label_does_not_leak_within_route(spark, make_data):
    values = [4, 9, 9, 4, None, None, None]
    events = [
        make_event(n, 1, 0.0, 1.0, event_value=value) for n, value in enumerate(values)
    ]
    data_dir = make_data(milepoint=[route(n) for n in range(1, 9)], route_event=events)
    expected = [(1, 4, None), *((n, None, 4) for n in range(2, 9))]
    assert (
        collect_sorted_rows(models.predict_functional_class(spark, data_dir))
        == expected
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (models.predict_exceptions, "exception_score"),
        (models.predict_roadway_type, "confidence"),
        (models.predict_functional_class, "predicted_class"),
        (models.route_shape_anomalies, "anomaly_score"),
    ],
)
def test_predictions_are_finite_for_edge_case_rows(spark, awkward_dir, query, column):
    values = query(spark, awkward_dir).toPandas()[column]
    assert len(values) > 100 and np.isfinite(values).all()


def test_injected_anomalies_rank_highest(spark, make_data):
    rng = random.Random(4)

    def make_points():
        return [
            (50 * step + rng.uniform(-9, 9), rng.uniform(-5, 5)) for step in range(10)
        ]

    routes = [route(n, *make_points()) for n in range(10, 110)]
    routes += [
        route(1, shape=[v | {"m": v["m"] * 1.609} for v in shape(*make_points())]),
        route(2, *((x, y + 900 * (x > 420)) for x, y in make_points())),
        route(3, *((10 * step, 50 * (step % 2)) for step in range(10))),
    ]
    ranked = models.route_shape_anomalies(spark, make_data(milepoint=routes))
    top_traits = dict(
        collect_sorted_rows(
            ranked.where("rank_in_type <= 3").select("objectid", "top_trait")
        )
    )
    assert set(top_traits) == {1, 2, 3} and top_traits[1].startswith("measure_")


@pytest.mark.parametrize(
    ("options", "is_learned"), [({}, True), ({"max_classes": 100}, False)]
)
def test_rare_class_is_excluded_only_with_max_classes(
    spark, make_data, caplog, options, is_learned
):
    routes = [route(n, roadway_type=3 if n >= 1000 else 1) for n in range(1008)]
    labels = [make_event(n, n, 0.0, 1.0, event_value=n // 10) for n in range(1008)]
    data_dir = make_data(milepoint=routes, route_event=labels)
    predictions = models.predict_functional_class(spark, data_dir, **options)
    assert predictions.where("predicted_class = 100").count() == 8 * is_learned
    assert ("8 rows have labels beyond" in caplog.text) != is_learned

"""Tests for jobs that write tables, covering output contents and behaviour on reruns."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from routelint.config import AS_OF
from routelint.queries import attributes, editing, geometry, review
from routelint.review.records import ReviewTable
from routelint.sources.outputs import SnapshotTable
from routelint.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.rows import OLD_DATE, make_edit, make_record, route


def read_snapshot(spark, path):
    return SnapshotTable(spark, path).read()


def test_extract_writes_full_rows_active_at_given_time(spark, make_data, tmp_path):
    data_dir = make_data(
        milepoint=[route(1, to_date=OLD_DATE), route(2, from_date=AS_OF)]
    )
    geometry.active_route_extract(spark, data_dir, as_of=OLD_DATE, output_dir=tmp_path)
    expected_df = read_table(spark, data_dir, "milepoint").where("objectid = 1")
    assert_same_rows(read_snapshot(spark, tmp_path / "active_routes"), expected_df)


def test_snapshot_is_written_to_version_directory(spark, make_data, tmp_path):
    unsafe_name = '../"odd*name"'
    data_dir = make_data(
        milepoint_edit=[make_edit(1, 5, version_name=unsafe_name), make_edit(2, 6)]
    )
    snapshot_df = editing.version_snapshot(
        spark, data_dir, version_name=unsafe_name, output_dir=tmp_path
    )
    assert collect_sorted_rows(snapshot_df.select("objectid")) == [(5,)]
    [version_dir] = tmp_path.iterdir()
    assert "shape" in read_snapshot(spark, version_dir).columns


def test_posting_is_idempotent_and_applies_only_newer_edits(spark, make_data, tmp_path):
    routes = [route(1), route(2), route(3)]
    edits = [make_edit(5, 1, direction="1"), make_edit(6, 2, edit_op="delete")]

    def post_edits(edit_batch):
        data_dir = make_data(milepoint=routes, milepoint_edit=edit_batch)
        posted_df = editing.post_approved_edits(spark, data_dir, output_dir=tmp_path)
        return collect_sorted_rows(posted_df.select("objectid", "edit_id"))

    assert post_edits(edits) == post_edits(edits) == [(1, 5), (3, None)]
    assert len(list(tmp_path.glob("milepoint/*commit*"))) == 1
    assert post_edits([make_edit(4, 1), make_edit(3, 2), make_edit(7, 3)]) == [
        (1, 5),
        (3, 7),
    ]
    assert (
        post_edits([make_edit(8, 2)]) == post_edits(edits) == [(1, 5), (2, 8), (3, 7)]
    )


def test_publishing_replaces_both_outputs_atomically(
    spark, make_data, tmp_path, monkeypatch
):
    def publish(invalid_id):
        routes = [route(n, signing="SR" if n == invalid_id else None) for n in (1, 2)]
        attributes.publish_clean_routes(
            spark, make_data(milepoint=routes), output_dir=tmp_path
        )

    def fail_on_quarantine(writer, path, original_write=DataFrameWriter.parquet):
        if path.endswith("quarantine"):
            raise ConnectionError
        original_write(writer, path)

    publish(invalid_id=1)
    publish(invalid_id=2)
    monkeypatch.setattr(DataFrameWriter, "parquet", fail_on_quarantine)
    with pytest.raises(ConnectionError):
        publish(invalid_id=1)
    published_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/current/{name}")
        for name in ("published", "quarantine")
    )
    assert collect_sorted_rows(published_df.select("objectid")) == [(1,)]
    assert collect_sorted_rows(quarantine_df.select("objectid", "rule_ids")) == [
        (2, "A6")
    ]


def test_deduplication_writes_full_records_and_is_idempotent(
    spark, small_dir, tmp_path
):
    deduplicated_df = review.review_store_dedup(spark, small_dir, output_dir=tmp_path)
    expected_df = read_table(spark, small_dir, "review_record").join(
        deduplicated_df, "record_id", "semi"
    )
    assert_same_rows(read_snapshot(spark, tmp_path / "review"), expected_df)
    expected_df.write.parquet(str(tmp_path / "review_record.parquet"))
    assert review.review_store_dedup(spark, tmp_path).count() == deduplicated_df.count()


def test_merge_closes_and_inserts_records_idempotently(spark, make_data, tmp_path):
    closed_at = datetime(2014, 7, 1)
    data_dir = make_data(
        milepoint=[route(1, signing="SR"), route(2, signing="SR")],
        review_record=[
            make_record(10, "A6", 1),
            make_record(11, "A6", 2, review_status="fixed", closed_at=closed_at),
            make_record(12, "A7", 1),
            make_record(13, "A7", 1, review_status="exception"),
            make_record(14, "A7", 1, version_name=None),
            make_record(15, "T7", 1),
        ],
    )
    review.review_status_merge(spark, data_dir, output_dir=tmp_path)
    merged_df = read_snapshot(spark, tmp_path / "review")
    assert collect_sorted_rows(
        merged_df.selectExpr("least(record_id, 16)", "review_status", "closed_at")
    ) == [
        (10, "open", None),
        (11, "fixed", closed_at),
        (12, "fixed", AS_OF),
        (13, "exception", None),
        (14, "open", None),
        (15, "open", None),
        (16, "open", None),
    ]
    rerun_df = review.review_status_merge(spark, data_dir, output_dir=tmp_path)
    assert collect_sorted_rows(rerun_df.select("merge_action")) == [
        ("keep",),
        ("keep",),
    ]
    assert len(list(tmp_path.glob("review/*commit*"))) == 1


def test_shared_exceptions_writes_only_exceptions_and_unsuppressed_findings(
    spark, make_data, tmp_path
):
    data_dir = make_data(
        milepoint=[route(1), route(2)],
        review_record=[
            make_record(10, "V1", 1, review_status="exception"),
            make_record(11, "V1", 2),
        ],
    )
    for _ in range(2):
        review.shared_exceptions(spark, data_dir, output_dir=tmp_path)
    records_df = ReviewTable(spark, tmp_path / "review").read()
    summary_df = records_df.selectExpr(
        "least(record_id, 12)", "orig_objectid", "review_status"
    )
    assert collect_sorted_rows(summary_df) == [(10, 1, "exception"), (12, 2, "open")]

"""Test that streaming results match batch results regardless of micro-batching or restarts."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from routelint.config import AS_OF
from routelint.session import overridden
from routelint.streaming import bursts, directions, edits, intake
from routelint.streaming.runner import StreamRun
from tests.support.compare import connect, collect_sorted_rows
from tests.support.parallel import started_cases
from tests.support.plans import get_physical_plan

STREAMS = {
    "stream_edit_neighbours": partial(edits.queue_neighbours, as_of=AS_OF),
    "stream_edit_bursts": bursts.track_bursts,
    "stream_repeated_directions": partial(
        directions.track_repeated_directions, as_of=AS_OF
    ),
    "stream_edit_checks": partial(edits.check_edits, as_of=AS_OF),
    "stream_version_state": edits.track_version_state,
    "stream_daily_edit_quality": partial(edits.count_daily, as_of=AS_OF),
    "stream_event_checks": partial(intake.screen_events, as_of=AS_OF),
    "stream_review_dedup": intake.deduplicate_records,
}
SOURCES = {"stream_event_checks": "route_event", "stream_review_dedup": "review_record"}


class InterruptedRun(StreamRun):
    """A stream run that fails after writing a micro-batch, before Spark commits it."""

    def each_batch(self, stream, handler):
        def handle_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise ConnectionError("stopped by the test")

        super().each_batch(stream, handle_then_fail)


@pytest.fixture(scope="module")
def after_three_deliveries(request, spark, awkward_dir, tmp_path_factory):
    def run_stream(name):
        base_dir = tmp_path_factory.mktemp(name)
        source = SOURCES.get(name, "milepoint_edit")
        source_dir = base_dir / "data" / f"{source}.parquet"
        shutil.copytree(
            awkward_dir, source_dir.parent, ignore=lambda *_: [source_dir.name]
        )
        source_dir.mkdir()
        rows = pq.read_table(Path(awkward_dir, source_dir.name))
        chunk_size = len(rows) // 3

        def ingest_chunk(index, chunk, run_cls=StreamRun):
            pq.write_table(chunk, source_dir / f"delivery-{index}.parquet")
            options = {"files_per_batch": 1, "state_partitions": 2}
            return STREAMS[name](
                run_cls(
                    spark.newSession(), source_dir.parent, base_dir / "out", **options
                )
            )

        ingest_chunk(0, rows[2 * chunk_size :])
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            ingest_chunk(1, rows[:chunk_size], InterruptedRun)
        return ingest_chunk(2, rows[chunk_size : 2 * chunk_size])

    with started_cases(request, run_stream) as results:
        yield results


def test_small_batch_reads_only_matching_buckets_of_static_table(spark, tmp_path):
    run = StreamRun(spark, tmp_path, tmp_path, interval="1 minute")
    pruned_df = run.divided(spark.range(100_000), ["id"])(spark.range(7, 8))
    assert "EqualTo(bucket" in get_physical_plan(pruned_df)
    assert (7,) in collect_sorted_rows(pruned_df) and pruned_df.count() < 200


def test_state_partitions_default_to_session_shuffle_partitions(
    spark, make_data, tmp_path
):
    with overridden(spark, {"spark.sql.shuffle.partitions": 3}):
        edits.check_edits(StreamRun(spark, make_data(), tmp_path), AS_OF)
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3

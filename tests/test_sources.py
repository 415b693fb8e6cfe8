"""Test strict input validation and fault-tolerant output writes."""

from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from routelint.errors import InputError, SettingError
from routelint.session import run_concurrently
from routelint.sources.outputs import AppendTable, SnapshotTable, UpsertTable
from routelint.sources.tables import read_table
from routelint.sources.workspace import (
    materialize,
    get_checkpoint_folder,
    short_lived_tables,
)
from tests.support.compare import collect_sorted_rows


def test_missing_table_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="milepoint"):
        read_table(spark, tmp_path, "milepoint")


@pytest.mark.parametrize(
    ("columns", "missing"),
    [
        (["* EXCEPT (county)"], "county"),
        (
            ["* EXCEPT (shape)", "transform(shape, v -> struct(v.x, v.y)) AS shape"],
            "shape.m",
        ),
    ],
)
def test_missing_column_raises_input_error(
    spark, small_dir, tmp_path, columns, missing
):
    incomplete_df = read_table(spark, small_dir, "milepoint").selectExpr(*columns)
    incomplete_df.write.parquet(str(tmp_path / "milepoint.parquet"))
    with pytest.raises(InputError, match=missing):
        read_table(spark, tmp_path, "milepoint")


def test_parquet_readers_see_only_latest_snapshot(spark, tmp_path):
    for size in (3, 2):
        SnapshotTable(spark, tmp_path).replace(spark.range(size))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)).select("id")) == [
        (0,),
        (1,),
    ]
    assert pq.read_table(tmp_path).num_rows == 2


def test_uncommitted_write_is_ignored_and_retry_is_idempotent(spark, tmp_path):
    snapshots = SnapshotTable(spark, tmp_path)
    log = AppendTable(spark, tmp_path)
    snapshots.replace(spark.range(1))
    snapshots.replace(spark.range(10, 12))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert (
        collect_sorted_rows(snapshots.read())
        == collect_sorted_rows(log.read())
        == [(0,)]
    )
    for _ in range(2):
        log.append(spark.range(5, 6), number=1)
    assert collect_sorted_rows(snapshots.read()) == [(5,)]
    assert collect_sorted_rows(log.read()) == [(0,), (5,)]


def test_upserts_and_deletes_persist_across_compactions(spark, tmp_path):
    table, expected = UpsertTable(spark, tmp_path, ["key"], compact_every=2), {}
    for batch_id, changes in enumerate(
        [{1: 1, None: 2}, {1: 3}, {2: 4, 1: -1}, {None: 5}, {1: 6}]
    ):
        df = spark.createDataFrame(list(changes.items()), "key INT, value INT")
        changed_keys = table.upsert(df, batch_id, removed="value < 0")
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        assert {key for (key,) in collect_sorted_rows(changed_keys)} == set(changes)
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            expected.items()
        )
    assert dict(collect_sorted_rows(table.read(through=1))) == {1: 3, None: 2}


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_context_exit(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_folder(spark)).path)
    with short_lived_tables(spark):
        [table] = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        data_file = Path(urlparse(table.inputFiles()[0]).path)
        assert data_file.is_relative_to(checkpoint_dir) and data_file.exists()
    assert checkpoint_dir.exists() and not data_file.exists()


def test_local_session_gets_default_checkpoint_dir_without_config_changes():
    # The local session stub has no config setters, so calling one would fail the test.
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert Path(
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
    ).is_dir()


@pytest.mark.parametrize("setting", ["hdfs:///checkpoints", None])
def test_cluster_session_requires_checkpoint_dir(setting):
    # Stub a session running on a cluster.
    cluster_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": setting},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with nullcontext() if setting else pytest.raises(SettingError):
        assert get_checkpoint_folder(cluster_session) == setting

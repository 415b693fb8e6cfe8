"""Fault-tolerant output tables.

Every write goes to a new numbered subfolder and is committed only once Spark has marked it with
``_SUCCESS``. Nothing is overwritten or deleted, so writes are atomic for readers. A table supports
only one writer at a time.

Tables that are replaced keep all but their current content in folders whose names begin with an
underscore, which Parquet readers skip. They need a file system that renames folders atomically.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from routelint.errors import InputError
from routelint.functions.values import struct
from routelint.session import run_concurrently
from routelint.sources.files import Folder

_VISIBLE_PREFIX = "commit="
_HIDDEN_PREFIX = "_commit-"
_CURRENT_DIR = "current"


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def exists(self) -> bool:
        """Return True if the table has at least one commit."""
        return bool(self._commits())

    def _commits(self) -> dict[int, str]:
        return {
            int(match[1]): f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).finished_writes()
            if (
                match := re.match(rf"(?:{_VISIBLE_PREFIX}|{_HIDDEN_PREFIX})(\d+)", name)
            )
        }

    def _write(
        self,
        rows: DataFrame,
        number: int | None,
        partition_by: Sequence[str] = (),
        prefix: str = _VISIBLE_PREFIX,
    ) -> str:
        commits = self._commits()
        if number is None:
            number = max(commits, default=-1) + 1
        if number in commits:
            # A replayed batch must still be fully consumed, or the stream's state isn't committed.
            rows.write.format("noop").mode("append").save()
            return commits[number]
        path = f"{self.path}/{prefix}{number:010d}-{uuid.uuid4().hex[:8]}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).parquet(path)
        return path

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            raise InputError(f"nothing has been written to {self.path}")
        return self.spark.read.parquet(*paths)


class AppendTable(_VersionedTable):
    """An append-only table."""

    def append(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Append rows and return them as written. Idempotent for a given commit ``number``."""
        return self.spark.read.schema(rows.schema).parquet(self._write(rows, number))

    def read(self) -> DataFrame:
        return self._read(list(self._commits().values()))


class PartitionedTable(_VersionedTable):
    """An append-only table whose commits are partitioned by one column."""

    def __init__(self, spark: SparkSession, path: str, schema: str, column: str):
        super().__init__(spark, path)
        self.schema = schema
        self.column = column

    def append(self, rows: DataFrame, **aggregates: str) -> dict[str, object]:
        """Append rows and return the aggregate metrics observed during the write."""
        observation = Observation()
        metrics = (expr(sql).alias(name) for name, sql in aggregates.items())
        self._write(rows.observe(observation, *metrics), None, [self.column])
        return observation.get

    def read(self) -> DataFrame:
        paths = self._commits().values()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).drop("commit")


class SnapshotTable(_VersionedTable):
    """A table that is fully replaced on every write and is readable by any Parquet reader.

    Previous snapshots are retained in hidden folders until they are expired externally.
    """

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them as written."""
        staged_name = self._write(rows, None, prefix=_HIDDEN_PREFIX).rpartition("/")[2]
        folder = Folder(self.spark, self.path)
        visible_name = staged_name.replace(_HIDDEN_PREFIX, _VISIBLE_PREFIX)
        for name in folder.finished_writes():
            if name.startswith(_VISIBLE_PREFIX):
                folder.rename(name, name.replace(_VISIBLE_PREFIX, _HIDDEN_PREFIX))
        folder.rename(staged_name, visible_name)
        return self.spark.read.schema(rows.schema).parquet(
            f"{self.path}/{visible_name}"
        )

    def read(self) -> DataFrame:
        return self._read([path for _, path in sorted(self._commits().items())[-1:]])


def replace_tables(
    spark: SparkSession, path: str, **tables: DataFrame
) -> list[DataFrame]:
    """Replace the plain Parquet tables ``<path>/current/<name>`` together, and return them."""
    release_dir = f"_release-{uuid.uuid4().hex}"
    writes = [
        partial(rows.write.parquet, f"{path}/{release_dir}/{name}")
        for name, rows in tables.items()
    ]
    list(run_concurrently(spark, writes))
    folder = Folder(spark, path)
    if folder.has(_CURRENT_DIR):
        folder.rename(_CURRENT_DIR, f"_before{release_dir}")
    folder.rename(release_dir, _CURRENT_DIR)
    return [
        spark.read.schema(rows.schema).parquet(f"{path}/{_CURRENT_DIR}/{name}")
        for name, rows in tables.items()
    ]


class UpsertTable(_VersionedTable):
    """A merge-on-read table whose commits, numbered from 0 without gaps, hold only changed rows.

    Reads return the latest row per key. Every ``compact_every``-th commit compacts the whole
    table, so a read never merges more than that many commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 64,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.compact_every = compact_every

    def upsert(self, rows: DataFrame, number: int, removed: str = "false") -> DataFrame:
        """Upsert rows by key, deleting those that match the ``removed`` predicate.

        Returns the keys that the commit changed.
        """
        changes = rows.selectExpr(
            "*", f"{removed} AS is_removed", f"{number}L AS write_no"
        )
        if number and number % self.compact_every == 0:
            existing = self._read(self._since_compaction(number - 1))
            merged = self._newest(existing.unionByName(changes))
            changes = merged.where(f"NOT is_removed OR write_no = {number}")
        committed = self.spark.read.schema(changes.schema).parquet(
            self._write(changes, number)
        )
        return committed.where(f"write_no = {number}").select(*self.keys)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table as of commit ``through``, which defaults to the latest commit."""
        paths = self._since_compaction(through)
        rows = self._read(paths) if len(paths) == 1 else self._newest(self._read(paths))
        return rows.where("NOT is_removed").drop("is_removed", "write_no")

    def _since_compaction(self, through: int | None) -> list[str]:
        commits = self._commits()
        last_commit = max(commits, default=0) if through is None else through
        first_commit = last_commit - last_commit % self.compact_every
        return [
            path
            for number, path in commits.items()
            if first_commit <= number <= last_commit
        ]

    def _newest(self, changelog: DataFrame) -> DataFrame:
        value_columns = [
            column for column in changelog.columns if column not in self.keys
        ]
        latest = changelog.groupBy(*self.keys).agg(
            expr(f"max_by({struct(value_columns)}, write_no) AS row")
        )
        return latest.selectExpr(*self.keys, "row.*").selectExpr(*changelog.columns)

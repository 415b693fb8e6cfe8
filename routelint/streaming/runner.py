"""Run a streaming query with its checkpoint and tables in one output folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64

from routelint.session import overridden
from routelint.sources.outputs import AppendTable, UpsertTable
from routelint.sources.tables import read_stream, read_table
from routelint.sources.workspace import materialize, short_lived_tables

FIXED_BUCKETS = 1024

_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = {
    _PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """The input, output and trigger configuration of a streaming query.

    By default the query processes all available files and stops. Restarting with the same
    ``output_dir`` resumes from the checkpoint. With an ``interval`` such as '1 minute' it runs
    until stopped. ``state_partitions`` is fixed on the first start. It defaults to the session's
    number of shuffle partitions or, if that isn't set, to one per core.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    @property
    def is_paced(self) -> bool:
        """True if the run may process multiple micro-batches."""
        return bool(self.interval or self.files_per_batch)

    def source(self, table: str) -> DataFrame:
        return read_stream(self.spark, self.data_dir, table, self.files_per_batch)

    def fixed(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def divided(
        self, static_df: DataFrame, keys: Sequence[str]
    ) -> Callable[[DataFrame], DataFrame]:
        """Bucket a static DataFrame by key and return a function that reads a batch's buckets.

        The rows are materialized once, sorted by a hash bucket of their keys. That isn't worth
        the cost in a single-batch run, where the returned function gives all rows instead.
        """
        if not self.is_paced:
            return lambda _: static_df
        bucket = pmod(xxhash64(*keys), FIXED_BUCKETS).alias("bucket")
        partitioned = static_df.select("*", bucket).repartitionByRange(
            "bucket", xxhash64(*static_df.columns)
        )
        bucketed = materialize(partitioned.sortWithinPartitions("bucket"))

        def read_matching_buckets(batch_df: DataFrame) -> DataFrame:
            bucket_ids = [
                row.bucket for row in batch_df.select(bucket).distinct().collect()
            ]
            return bucketed.where(col("bucket").isin(bucket_ids)).drop("bucket")

        return read_matching_buckets

    def append_table(self, name: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.output_dir}/{name}")

    def upsert_table(self, name: str, keys: Sequence[str]) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.output_dir}/{name}", keys)

    def each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], object]
    ) -> None:
        """Run the query, calling ``handler`` with each micro-batch's new or updated rows and ID."""

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_tables(self.spark):
                handler(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch_with_cleanup)
        )
        with overridden(self.spark, self._state_settings()):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep_current(
        self, aggregate: DataFrame, name: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregate into a table, and return the table's final rows."""
        table = self.upsert_table(name, keys)
        self.each_batch(aggregate, table.upsert)
        return table.read()

    def _state_settings(self) -> dict[str, object]:
        conf = self.spark.conf
        settings = {} if conf.get(_PROVIDER_SETTING, None) else dict(_ROCKSDB)
        # With dynamic allocation the initial core count is unreliable, so use the session's setting.
        uses_dynamic_allocation = (
            conf.get("spark.dynamicAllocation.enabled", "false") == "true"
        )
        has_shuffle_setting = conf.get("spark.sql.shuffle.partitions", None) is not None
        cores = (
            None
            if uses_dynamic_allocation or has_shuffle_setting
            else self.spark.sparkContext.defaultParallelism
        )
        if partitions := self.state_partitions or cores:
            settings["spark.sql.shuffle.partitions"] = partitions
        return settings

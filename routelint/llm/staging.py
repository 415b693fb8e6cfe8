"""Materialize intermediate results so they survive executor loss, and clean up temporary files."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routelint.session import overridden
from routelint.sources.workspace import materialize, short_lived_tables


def stage(rows: DataFrame, codec: str = "snappy") -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files."""
    conf_overrides = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": codec,
    }
    with overridden(rows.sparkSession, conf_overrides):
        return materialize(rows)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables staged inside the ``with`` block on exit.

    Yields a function for staging results that must outlive the block.
    """
    outer_context = copy_context()
    with short_lived_tables(spark):
        yield partial(outer_context.run, stage)

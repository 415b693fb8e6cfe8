"""Intermediate tables and default output folders, below ``spark.checkpoint.dir``.

Lineage is cut by writing Parquet to the cluster's shared folder. Such a table outlives any
executor, and Spark knows its true size when it plans the joins that read it.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from routelint.errors import SettingError
from routelint.sources.files import ScratchFolder

_application_folders: dict[str, str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)
_lock = threading.RLock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    Only a local session may leave it unset. It then uses a temp folder deleted when Python exits.
    """
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder.rstrip("/")
    if context.master.partition("[")[0] not in ("local", "local-cluster"):
        raise SettingError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    with _lock:
        return _get_local_temp_folder().name


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if set, otherwise a unique job path under the checkpoint folder."""
    return str(
        output_dir
        or f"{get_checkpoint_folder(spark)}/routelint/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table, kept by default until the application ends, and return it.

    ``spark`` is the session that reads the table back. It defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    path = f"{_get_scratch_folder(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, predicate: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and, in the same pass, count those that match ``predicate``."""
    observation = Observation()
    table = materialize(
        rows.observe(observation, expr(f"count_if({predicate}) AS matches"))
    )
    return table, observation.get["matches"]


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside a ``with`` block when it exits."""
    folder = ScratchFolder(spark, f"{get_checkpoint_folder(spark)}/routelint")
    token = _block_folder.set(folder.path)
    try:
        yield
    finally:
        _block_folder.reset(token)
        folder.remove()


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="routelint-", ignore_cleanup_errors=True)


def _get_scratch_folder(spark: SparkSession) -> str:
    if path := _block_folder.get():
        return path
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            folder = ScratchFolder(spark, f"{get_checkpoint_folder(spark)}/routelint")
            folder.remove_on_exit()
            _application_folders[app_id] = folder.path
        return _application_folders[app_id]

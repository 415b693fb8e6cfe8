"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from routelint.errors import InputError
from routelint.functions.values import is_active_as_of
from routelint.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    Raises ``InputError`` if the table or a column is missing. Spark would otherwise fill missing
    columns with nulls, which the checks would then report as data quality violations.
    """
    path = f"{data_dir}/{name}.parquet"
    try:
        file_schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        raise InputError(f"cannot read table {name} at {path}") from error
    table = spark.read.schema(SCHEMAS[name]).parquet(path)
    missing_fields = set(_field_paths(table.schema)) - set(_field_paths(file_schema))
    if missing_fields:
        raise InputError(
            f"table {name} at {path} lacks {', '.join(sorted(missing_fields))}"
        )
    return table


def read_active(
    spark: SparkSession, data_dir: str, name: str, as_of: datetime
) -> DataFrame:
    """Read the rows of a table that are valid at ``as_of``."""
    return read_table(spark, data_dir, name).where(is_active_as_of(as_of))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, with the same schema validation as ``read_table``."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only if its path is a glob pattern.
    escaped_dir = re.sub(r"[][{}*?\\]", r"\\\g<0>", str(data_dir))
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")


class Tables:
    """The tables in a data folder, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str, **overrides: DataFrame):
        self.spark = spark
        self.data_dir = data_dir
        self._opened = overrides

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.data_dir, name)
        return self._opened[name]

    def replacing(self, **tables: DataFrame) -> Tables:
        """Return a copy with some tables overridden, e.g. by an edit version's view of the routes."""
        return Tables(self.spark, self.data_dir, **{**self._opened, **tables})


def _field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _field_paths(data_type.elementType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type:
            path = prefix + field.name.lower()
            yield path
            yield from _field_paths(field.dataType, f"{path}.")

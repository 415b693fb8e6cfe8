"""Build Spark literals from small driver-side data, such as parameters and catalogue entries."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def literal_array(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal of any element type with a single call into the JVM."""
    return from_json(lit(json.dumps(list(values))), f"ARRAY<{element_type}>")


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a DataFrame from literals. Unlike ``createDataFrame``, this needs no Python worker."""
    return spark.sql("SELECT 1").select(
        inline(literal_array(rows, f"STRUCT<{schema}>"))
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Build an empty DataFrame that the optimizer can prune from joins and unions."""
    return literal_table(spark, [], schema).limit(0)

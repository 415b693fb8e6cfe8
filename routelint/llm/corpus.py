"""Corpus table readers and helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, make_valid_utf8, struct

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A Parquet file below this size is usually one row group, which only one task can read.
ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning a single small file for parallelism."""
    documents = read_corpus_table(spark, data_dir, "documents")
    size_bytes = documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(size_bytes) <= ROW_GROUP_BYTES and len(documents.inputFiles()) == 1:
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents


def select_texts(documents: DataFrame, *other_columns: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``other_columns``, filling null text with an empty string."""
    return documents.select(
        col("doc_id").cast("bigint"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        *other_columns,
    )


def select_unicode_texts(
    documents: DataFrame, *other_columns: str | Column
) -> DataFrame:
    """Like ``select_texts``, but replace invalid UTF-8 with U+FFFD for steps that decode text."""
    return select_texts(documents, *other_columns).withColumn(
        "text", make_valid_utf8("text")
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, for operators whose results use it as a unique key.

    Rows with a null ID are dropped. Among rows with the same ID, the one whose text sorts last is
    kept. Only the ID column is shuffled unless there are duplicates.
    """
    documents = documents.where("doc_id IS NOT NULL")
    if documents.groupBy("doc_id").count().where("count > 1").isEmpty():
        return documents
    rows = documents.select("doc_id", struct("*").alias("row"))
    max_row = expr("max_by(row, struct(row.text, string(row))) AS row")
    return rows.groupBy("doc_id").agg(max_row).select("row.*")


def in_fold(num_folds: int, fold: int) -> Column:
    """True if the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``."""
    return expr(f"crc32(binary(string(doc_id))) % {num_folds} <=> {fold}")


def bind_expr(name: str, value: str, body: str) -> str:
    """Return SQL for ``body`` with ``value`` evaluated once and bound to ``name``.

    Catalyst would inline a projected column into a lambda and recompute it for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def sliding_window_expr(array: str, width: int, template: str) -> str:
    """Return SQL for an array with one value per window of ``width`` consecutive elements.

    In ``template``, ``{}`` is replaced with the window's elements and ``i`` is its start index.
    """
    elements = ", ".join(f"{array}[i + {offset}]" for offset in range(width))
    windows = f"transform(sequence(0, size({array}) - {width}), i -> {template.format(elements)})"
    return f"if(size({array}) < {width}, array(), {windows})"

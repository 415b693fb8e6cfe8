"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. Every stage except the last preserves its input columns,
regardless of their names. Text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routelint.llm.corpus import read_corpus_table, read_documents
from routelint.llm.decontamination import drop_contaminated
from routelint.llm.jaccard import drop_near_duplicates
from routelint.llm.mixing import mix_documents
from routelint.llm.quality import filter_accepted
from routelint.llm.queries import SOURCE_WEIGHTS, write_and_check_tokens
from routelint.llm.staging import scratch_space, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the default quality policy, including those with null or empty text.

    Rows are evaluated independently, so duplicates and rows with a null id may remain.
    """
    return filter_accepted(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster, plus all documents with no words.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is used.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts never match.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is used.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning each one zero to three times.

    Null is treated as its own source. Rows with no words or a null id are dropped. For duplicate
    ids, the row whose text sorts last is used.
    """
    return mix_documents(docs, SOURCE_WEIGHTS)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to token files and return its position and checksum.

    Null or empty text is encoded as just the end token. Rows with a null id are written last.
    """
    return write_and_check_tokens(docs, output_dir)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet.

    Token files are written to ``output_dir``, by default a new directory under
    ``spark.checkpoint.dir``.
    """
    *transforms, (_, encode) = STAGES
    docs = read_documents(spark, sf_dir)
    with scratch_space(spark) as retain:
        for _, transform in transforms:
            docs = stage(transform(spark, docs, sf_dir))
        return retain(encode(spark, docs, sf_dir, output_dir))

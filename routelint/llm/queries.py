"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and returns one row per document.

Queries read ``documents.parquet``, plus ``benchmark.parquet`` or ``labels.parquet`` where needed,
apply one operator with its production settings, and reduce texts and spans to digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from routelint.errors import SettingError
from routelint.llm import likelihood, quality
from routelint.llm.corpus import in_fold, read_corpus_table, read_documents
from routelint.llm.decontamination import flag_contaminated
from routelint.llm.jaccard import cluster_near_duplicates
from routelint.llm.language import fit_languages, identify_languages
from routelint.llm.mixing import plan_mix
from routelint.llm.pii import BASE_KINDS, find_personal_data
from routelint.llm.staging import stage
from routelint.llm.substrings import remove_repeated_passages
from routelint.llm.token_files import read_token_files, write_token_files
from routelint.llm.toxicity import ToxicitySettings, score_toxicity
from routelint.sources.workspace import resolve_output_folder

TOKENIZER_NAME = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.3

# One fold of the documents is held out from training for model evaluation.
HELD_OUT_FOLD = 2
CLASSIFIER_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and results under the base and standard policies."""
    metrics = stage(quality.compute_quality_metrics(read_documents(spark, data_dir)))
    return quality.apply_policy(metrics, quality.STANDARD).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{quality.fails_any_rule(quality.BASE.mask)} AS base_failed",
        "kept",
        "failures",
        "policy",
        "reasons",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages found in earlier documents and summarize each remaining text."""
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        "sha2(text, 256) AS kept_sha256",
        "bigint(size(repeats)) AS n_repeats",
    )


def token_output(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and return each document's offset and checksum."""
    return write_and_check_tokens(
        read_documents(spark, data_dir), output_dir, tokenizer_file
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 75% of a benchmark item's 5-word shingles."""
    benchmark_items = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_documents(spark, data_dir), benchmark_items)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with sources weighted 1, 2, 3, 1, ... in order."""
    usage = plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training folds."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(CLASSIFIER_FOLDS, HELD_OUT_FOLD)
    predictions = identify_languages(
        documents, fit_languages(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with a digest of the base spans."""

    def format_spans_sql(spans: str) -> str:
        return f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))"

    base_spans = "filter(spans, s -> s.is_base)"
    counts = [
        f"bigint(size(filter({base_spans}, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in BASE_KINDS
    ]
    return find_personal_data(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *counts,
        f"sha2({format_spans_sql(base_spans)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Predict each document's toxicity probability using labels from the training folds.

    ``settings.max_examples`` caps the number of labeled training examples. ``evidence`` lists
    the toxic examples among a document's neighbors, nearest first.
    """
    held_out = in_fold(CLASSIFIER_FOLDS, HELD_OUT_FOLD)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    return score_toxicity(read_documents(spark, data_dir), labels, settings).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        expr("concat_ws(',', filter(neighbours, one -> one.toxic).doc_id) AS evidence"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a Jaccard similarity threshold of 0.75."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and word unigrams (``base_score``)."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(LANGUAGE_MODEL_FOLDS, HELD_OUT_FOLD)
    train_docs = documents.where(~held_out)
    unigram_scores = likelihood.score_unigrams(
        documents, likelihood.count_words(train_docs)
    )
    ppm_scores = likelihood.score_ppm(documents, likelihood.train_ppm(train_docs))
    joined = unigram_scores.withColumnRenamed("score", "base_score").join(
        ppm_scores, "doc_id"
    )
    return joined.select("doc_id", held_out.alias("held_out"), *joined.columns[1:])


def write_and_check_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write token files, read them back and return (doc_id, start, n_tokens, ids_crc32).

    Files are written to ``output_dir``, which defaults to a new directory under
    ``spark.checkpoint.dir``. The default tokenizer is the byte-level one in ``TOKENIZER_DIR``.
    """
    if tokenizer_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise SettingError("give a tokenizer file, or set TOKENIZER_DIR")
        tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    spark = documents.sparkSession
    output_path = resolve_output_folder(spark, output_dir, "tokens")
    write_token_files(documents, output_path, tokenizer_file)
    return read_token_files(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )

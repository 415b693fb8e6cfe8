"""Language identification by multinomial naive Bayes over hashed character n-grams.

The features are the 1- to 4-grams of lowercased words, including word boundaries. Training sums
one count matrix per task, and prediction broadcasts the log-probabilities; no text is shuffled.
If the model exceeds one broadcast, labels are scored in blocks and the top predictions are merged.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from routelint.errors import InputError
from routelint.kernels.arrays import numbers
from routelint.llm.corpus import select_unicode_texts
from routelint.llm.kernels import bayes
from routelint.llm.staging import stage
from routelint.operators.joins import lookup_join

# Size limit for one broadcast: 128 MB, or 256 languages with the default hash size.
MAX_MODEL_CELLS = 1 << 25

# About four times the number of world languages; a column with more values holds something else.
MAX_LABELS = 1 << 15


@dataclass(frozen=True)
class LanguageModel:
    """Sorted labels, their log priors, and n-gram counts by label and hash bucket.

    ``counts`` is a materialized (cell, uses) table, and ``seen`` marks the non-empty buckets.
    """

    labels: tuple[str, ...]
    log_priors: np.ndarray
    counts: DataFrame
    seen: np.ndarray
    smoothing: float

    def log_likelihoods(self, block: slice) -> np.ndarray:
        """Return the matrix of log P(hash bucket | label) for a block of consecutive labels."""
        start, stop, _ = block.indices(len(self.labels))
        start_cell = start * len(self.seen)
        end_cell = stop * len(self.seen)
        totals = self.counts.where(
            f"cell >= {start_cell} AND cell < {end_cell}"
        ).toArrow()
        counts = np.zeros((stop - start, len(self.seen)))
        counts.ravel()[numbers(totals["cell"]) - start_cell] = numbers(totals["uses"])
        smoothed = counts[:, self.seen] + self.smoothing
        # Ignore n-grams unseen in training, which would favour the languages with the least text.
        matrix = np.zeros(counts.shape, dtype=np.float32)
        matrix[:, self.seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        return matrix


def fit_languages(
    documents: DataFrame, hash_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``.

    Rows are not deduplicated, and null or empty texts contribute only to the priors.
    Without labelled rows the model has no labels. Every label gets all ``2 ** hash_bits`` buckets,
    regardless of the number of labels.
    """
    labelled_df = select_unicode_texts(documents, col("lang").cast("string")).where(
        "lang IS NOT NULL"
    )
    label_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise InputError(
            f"lang has more than {MAX_LABELS} values, which cannot be languages"
        )
    labels = tuple(label_counts)
    num_buckets = 1 << hash_bits
    count_grams = partial(
        bayes.count_grams,
        labels=labels,
        hash_bits=hash_bits,
        most_rows=_labels_per_block(num_buckets),
    )
    counts_df = stage(
        labelled_df.select("text", "lang")
        .mapInArrow(count_grams, "cell BIGINT, uses BIGINT")
        .groupBy("cell")
        .agg(expr("sum(uses) AS uses"))
    )
    seen = np.zeros(num_buckets, dtype=bool)
    seen[
        numbers(counts_df.selectExpr(f"cell % {num_buckets}").distinct().toArrow()[0])
    ] = True
    priors = np.array(list(label_counts.values()), dtype=float)
    return LanguageModel(
        labels, np.log(priors / priors.sum()), counts_df, seen, smoothing
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely label ``lang_pred`` and its posterior ``score`` per row.

    Predictions use the full text and nothing else, so duplicate rows and rows with null ids are
    all scored. Ties resolve to the first label. The result is 'und' with score 0 if the text is
    null or has no letters, or if the model has no labels. Empty input returns no rows.
    """
    texts_df = select_unicode_texts(documents)
    if not model.labels:
        return texts_df.selectExpr(
            "doc_id", f"'{bayes.UNDETERMINED}' AS lang_pred", "0D AS score"
        )
    broadcast = texts_df.sparkSession.sparkContext.broadcast
    step = _labels_per_block(len(model.seen))
    blocks = [slice(start, start + step) for start in range(0, len(model.labels), step)]
    if len(blocks) == 1:
        matrix = broadcast(model.log_likelihoods(blocks[0]))
        preds_df = _classify(
            texts_df.selectExpr("doc_id AS key", "text"), model, blocks[0], matrix
        )
        return preds_df.selectExpr("key AS doc_id", "lang_pred", "score")

    # Ids may be null or duplicated, so use a hash of the text as the join key across blocks.
    texts_df = texts_df.withColumn("key", expr("unhex(sha2(text, 256))"))
    block_preds = []
    for block in blocks:
        matrix = broadcast(model.log_likelihoods(block))
        preds_df = _classify(texts_df.select("key", "text"), model, block, matrix)
        block_preds.append(stage(preds_df.dropDuplicates(["key"])))
        matrix.destroy()
    merged_df = _merge_block_predictions(reduce(DataFrame.union, block_preds))
    return lookup_join(texts_df.drop("text"), merged_df, ["key"]).select(
        "doc_id", "lang_pred", "score"
    )


def _labels_per_block(num_buckets: int) -> int:
    return max(MAX_MODEL_CELLS // num_buckets, 1)


def _classify(
    df: DataFrame, model: LanguageModel, block: slice, matrix: Broadcast
) -> DataFrame:
    """Predict a block's most likely label and its within-block posterior for each (key, text)."""
    classify = partial(
        bayes.classify,
        labels=model.labels[block],
        log_priors=model.log_priors[block],
        log_likelihoods=matrix,
    )
    key_type = df.schema["key"].dataType.simpleString()
    return df.mapInArrow(
        classify, f"key {key_type}, lang_pred STRING, score DOUBLE, evidence DOUBLE"
    )


def _merge_block_predictions(preds_df: DataFrame) -> DataFrame:
    """Select each key's best prediction across blocks and compute its posterior over all labels."""
    ranked = expr(
        "sort_array(collect_list(struct(-evidence AS cost, lang_pred, score))) AS best"
    )
    normalizer = "aggregate(best, 0D, (sum, one) -> sum + exp(best[0].cost - one.cost) / one.score)"
    score_expr = f"if(best[0].score > 0, 1 / {normalizer}, 0D) AS score"
    grouped_df = preds_df.groupBy("key").agg(ranked)
    return grouped_df.selectExpr("key", "best[0].lang_pred AS lang_pred", score_expr)

"""Score documents with a byte-level prediction by partial matching (PPM) language model.

The model is pretrained: an unpruned table of counts for every byte in every context of the training
texts. Tasks compute n-gram log probabilities by rebuilding individual trie branches, whose size is
bounded by the alphabet. A word unigram model with add-one smoothing serves as a baseline.

Neither model is collected to the driver in full. The most frequent entries, which would skew a
join, are broadcast up to a fixed limit; all other tokens are looked up with a join.

All functions lowercase A-Z, treat null text as empty (just the end-of-text token), and never
truncate long texts. Training counts every row. Scoring handles null and duplicate IDs as
``deduplicate_by_id`` does, and returns no rows for empty input. A model trained on no data is
uniform.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from routelint.errors import SettingError
from routelint.kernels.arrays import numbers
from routelint.llm.corpus import deduplicate_by_id, select_texts
from routelint.llm.kernels import ppm, tallies
from routelint.llm.staging import scratch_space, stage
from routelint.operators.joins import lookup_join
from routelint.tuning import IntSetting

# Maximum number of model entries to broadcast, and maximum length of a broadcast word.
FREQUENT_TOKENS = IntSetting("spark.routelint.frequentTokens", 1 << 19)
FREQUENT_WORD_BYTES = 64

MAX_ORDER = 6


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM model: context length, n-gram counts (token, uses) and top trie levels."""

    order: int
    grams: DataFrame
    top: ppm.TrieLevel


def train_ppm(documents: DataFrame, order: int = 4) -> PpmModel:
    """Train a PPM model by counting each byte in the context of the preceding ``order`` bytes."""
    if not ppm.BRANCH_ORDER <= order <= MAX_ORDER:
        raise SettingError(f"order must be between {ppm.BRANCH_ORDER} and {MAX_ORDER}")
    ngrams = _count_tokens(documents, partial(ppm.byte_grams, order=order), "BIGINT")
    top_order = ppm.BRANCH_ORDER - 1
    top_counts = (
        ngrams.groupBy(expr(f"token & {ppm.gram_mask(top_order)}"))
        .sum("uses")
        .toArrow()
    )
    return PpmModel(
        order,
        ngrams,
        ppm.extend_trie(None, *map(numbers, top_counts.columns), top_order),
    )


def score_ppm(documents: DataFrame, model: PpmModel) -> DataFrame:
    """Return each document's ``score`` (log10 probability of its text) and ``bits_per_byte``."""

    def score_rare_tokens(tokens: DataFrame) -> DataFrame:
        unseen = (
            tokens.distinct()
            .join(model.grams, "token", "anti")
            .withColumn("uses", lit(0))
        )
        return _with_log_probabilities(model.grams.unionByName(unseen), model)

    tokenizer = partial(ppm.byte_grams, order=model.order)
    with scratch_space(documents.sparkSession) as stage_result:
        frequent = _with_log_probabilities(model.grams, model).where(
            _is_frequent(model.grams)
        )
        sums = stage_result(
            _sum_token_values(documents, tokenizer, frequent, score_rare_tokens)
        )
    return sums.selectExpr(
        "doc_id", "total AS score", "-total / log10(2) / n_tokens AS bits_per_byte"
    )


def count_words(documents: DataFrame) -> DataFrame:
    """Return unigram counts (token, uses) for all words and the empty end-of-text token."""
    return _count_tokens(documents, tallies.word_tokens, "BINARY")


def score_unigrams(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, the model's ``train_tokens`` and ``score`` per document.

    The score is the sum of log10((uses + 1) / (N + V + 1)), where N is the training token count
    and V is the vocabulary size.
    """
    train_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(uses), 0)", "count(*)"
    ).first()
    log_counts = counts.withColumn("value", expr("log10(uses + 1)"))
    with scratch_space(documents.sparkSession) as stage_result:
        short_words = log_counts.where(f"length(token) <= {FREQUENT_WORD_BYTES}")
        frequent = short_words.where(_is_frequent(short_words))
        sums = stage_result(
            _sum_token_values(
                documents, tallies.word_tokens, frequent, lambda _: log_counts
            )
        )
    return sums.selectExpr(
        "doc_id",
        "n_tokens",
        "n_valued AS n_known",
        f"{train_tokens}L AS train_tokens",
        f"total - n_tokens * {math.log10(train_tokens + vocab_size + 1)!r}D AS score",
    )


def _count_tokens(
    documents: DataFrame, split: tallies.Tokenizer, token_type: str
) -> DataFrame:
    return stage(
        select_texts(documents)
        .select("text")
        .mapInArrow(
            partial(tallies.count_tokens, split=split),
            f"token {token_type}, uses BIGINT",
        )
        .groupBy("token")
        .agg(expr("sum(uses) AS uses"))
    )


def _with_log_probabilities(ngrams: DataFrame, model: PpmModel) -> DataFrame:
    """Add log10 probabilities as ``value``. ``ngrams`` must include every n-gram in the model."""
    top_levels, order = model.top, model.order
    branch = expr(f"shiftright(token & {ppm.gram_mask(ppm.BRANCH_ORDER)}, 8)")
    return (
        ngrams.withColumn("branch", branch)
        .groupBy("branch")
        .applyInArrow(
            lambda table: ppm.score_branch(table, top_levels, order),
            "token BIGINT, uses BIGINT, value DOUBLE",
        )
    )


def _is_frequent(counts: DataFrame) -> str:
    """Return a SQL predicate on ``uses`` that matches at most ``FREQUENT_TOKENS`` rows."""
    bucket_sql = "int(4 * log2(uses))"
    capacity = FREQUENT_TOKENS.get(counts.sparkSession)
    for bucket, n_tokens in sorted(
        counts.groupBy(expr(bucket_sql)).count().collect(), reverse=True
    ):
        capacity -= n_tokens
        if capacity < 0:
            return f"{bucket_sql} > {bucket}"
    return "true"


def _sum_token_values(
    documents: DataFrame,
    split: tallies.Tokenizer,
    frequent: DataFrame,
    get_rare_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``n_tokens``, ``n_valued`` (tokens with a value) and the value ``total`` per document.

    ``frequent`` is a small (token, value) lookup table to broadcast. ``get_rare_values`` returns
    the lookup table for the remaining tokens.
    """
    token_type = frequent.schema["token"].dataType.simpleString()
    lookup_table = frequent.select("token", "value").toArrow().combine_chunks()
    broadcast_lookup = documents.sparkSession.sparkContext.broadcast(lookup_table)
    partial_sums = stage(
        deduplicate_by_id(select_texts(documents)).mapInArrow(
            partial(tallies.sum_frequent, split=split, frequent=broadcast_lookup),
            f"doc_id BIGINT, n_tokens BIGINT, total DOUBLE, rest ARRAY<{token_type}>",
        )
    )
    broadcast_lookup.unpersist()
    rare = partial_sums.selectExpr("doc_id", "explode(rest) AS token")
    rare_sums = (
        lookup_join(
            rare,
            get_rare_values(rare.select("token")).select("token", "value"),
            ["token"],
        )
        .groupBy("doc_id")
        .agg(expr("count(*) AS rest_valued"), expr("sum(value) AS rest_total"))
    )
    return partial_sums.join(rare_sums, "doc_id", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_tokens - size(rest) + coalesce(rest_valued, 0) AS n_valued",
        "total + coalesce(rest_total, 0) AS total",
    )

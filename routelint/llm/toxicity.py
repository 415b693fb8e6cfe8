"""Toxicity scoring with k-nearest neighbours, using exact TF-IDF cosine similarity.

The vocabulary covers every term in the labelled examples, so a text is compared with all examples
that share a word with it. However, an insult may be only a few words in a long text, so standard
weights would match neighbours on topic rather than tone. Significant terms, which occur
significantly more often in toxic examples, are therefore boosted. The pooled count of the other
words alongside them is boosted too, to distinguish an isolated term in a long text from a text
full of them. Document frequencies are computed over the whole corpus.

The examples are stored in a block-max inverted index, which is broadcast. Each document's
neighbours cast a distance-weighted vote, which is calibrated to a probability by isotonic
regression on the examples' leave-one-out votes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, expr

from routelint.kernels.arrays import numbers
from routelint.llm.corpus import deduplicate_by_id, select_unicode_texts
from routelint.llm.kernels import neighbours
from routelint.llm.staging import stage
from routelint.session import overridden
from routelint.sources.small import literal_array

# A neighbour at cosine distance d has weight (1 - d) / (d + VOTE_SMOOTHING), so that many examples
# sharing only a few common words don't outvote an exact duplicate of the text.
VOTE_SMOOTHING = 0.1
VOTE_LEVELS = 50

# Large enough for one significant term to determine the neighbours of a text with tens of thousands
# of words.
SIGNIFICANT_TERM_BOOST = 100

# Term ids are sorted within a vector, so delta encoding is more compact than dictionary encoding.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#terms.list.element": "false",
}

_NEIGHBOURS_SCHEMA = "doc_id BIGINT, neighbours ARRAY<STRUCT<doc_id BIGINT, cosine DOUBLE, toxic BOOLEAN>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters. Only ``max_examples`` limits how much data is collected and broadcast.

    ``max_examples``: maximum number of distinct labelled texts to train on, sampled by text hash.
    ``false_discovery_rate``: tolerated fraction of false positives among the significant terms.
    ``min_lift``: minimum ratio of a term's rate in toxic examples to its rate in clean ones.
    Without it, a word that is common in clean texts would outweigh a single insult in a long text.
    """

    neighbours: int = 21
    max_examples: int = 50_000
    false_discovery_rate: float = 0.01
    min_lift: float = 8.0


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return each document's toxicity probability (``score``) and its ``neighbours`` as evidence.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels and labels of unknown documents
    are ignored. Identical texts form one example, which is toxic if at least half its labels are.
    ``neighbours`` lists (doc_id, cosine, toxic), nearest first, with ties broken deterministically.

    A score depends only on the document's full text. A text that shares no word with any example,
    such as a null or empty one, has no neighbours and gets the lowest score. Without labels, all
    scores are 0. Null and duplicate ids are handled by ``deduplicate_by_id``. Empty input returns
    no rows.
    """
    texts = deduplicate_by_id(select_unicode_texts(documents))
    examples = F.broadcast(
        stage(_sample_training_examples(texts, labels, settings.max_examples))
    )
    term_counts = _count_terms(texts, examples)
    significant_terms = _select_significant_terms(term_counts, examples, settings)
    vocabulary = _build_vocabulary(term_counts, significant_terms)
    broadcast = texts.sparkSession.sparkContext.broadcast
    vectors = texts.mapInArrow(
        partial(
            neighbours.vectorize,
            terms=broadcast(vocabulary),
            telling=len(significant_terms),
        ),
        "doc_id BIGINT, terms ARRAY<INT>, uses ARRAY<INT>",
    )
    with overridden(texts.sparkSession, _DELTA_ENCODING_OPTIONS):
        vectors = stage(vectors, "zstd")
    example_vectors = vectors.join(examples, "doc_id")
    index = neighbours.BlockMaxIndex(
        example_vectors.where("size(terms) > 0").toArrow().combine_chunks(),
        _term_weights(vectors, len(vocabulary), len(significant_terms)),
    )
    index = broadcast(neighbours.serialize_index(index))

    k = settings.neighbours
    neighbours_excluding_self = expr(
        f"slice(filter(neighbours, other -> other.doc_id <> doc_id), 1, {k})"
    )
    # Coalesce because examples are sparse in the corpus and the search is cheapest in full batches.
    coalesced = example_vectors.coalesce(
        texts.sparkSession.sparkContext.defaultParallelism
    )
    example_neighbours = stage(_search(coalesced, index, k + 1))
    leave_one_out = example_neighbours.withColumn(
        "neighbours", neighbours_excluding_self
    )
    probabilities = _calibrate(leave_one_out.join(examples, "doc_id"))
    score = literal_array(probabilities, "DOUBLE")[expr(_vote_level_sql())]
    all_neighbours = _search(vectors, index, k, besides=examples).unionByName(
        example_neighbours.withColumn("neighbours", F.slice("neighbours", 1, k))
    )
    return all_neighbours.select("doc_id", score.alias("score"), "neighbours")


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return (doc_id, toxic) for at most ``max_examples`` distinct labelled texts."""
    labels = labels.selectExpr("doc_id", "int(int(toxic) > 0) AS toxic").dropna()
    label_margins = labels.groupBy("doc_id").agg(expr("sum(2 * toxic - 1) AS margin"))
    deduplicated = stage(
        texts.selectExpr("doc_id", "xxhash64(text) AS content")
        .join(label_margins, "doc_id")
        .groupBy("content")
        .agg(expr("min(doc_id) AS doc_id"), expr("sum(margin) >= 0 AS toxic"))
    )
    sampled = deduplicated.where(
        f"pmod(content, {deduplicated.count() + 1}) <= {2 * max_examples}"
    )
    return sampled.orderBy("content").limit(max_examples).drop("content")


def _count_terms(texts: DataFrame, examples: DataFrame) -> DataFrame:
    """Count the examples (``holders``) and toxic examples (``hits``) containing each ``term``."""
    return stage(
        texts.join(examples, "doc_id")
        .mapInArrow(
            neighbours.count_terms_by_label,
            "term STRING, holders BIGINT, toxic_holders BIGINT",
        )
        .groupBy("term")
        .agg(expr("sum(holders) AS holders"), expr("sum(toxic_holders) AS hits"))
    )


def _select_significant_terms(
    term_counts: DataFrame, examples: DataFrame, settings: ToxicitySettings
) -> list[str]:
    """Select terms associated with toxicity, using a G-test with Benjamini-Hochberg correction."""
    n_total, n_toxic = examples.selectExpr("count(*)", "count_if(toxic)").first()
    if n_toxic in (0, n_total):
        return []
    term_counts = term_counts.where("holders > 1")
    contingency_cells = {
        "hits": f"holders * {n_toxic}",
        "holders - hits": f"holders * {n_total - n_toxic}",
        f"{n_toxic} - hits": f"({n_total} - holders) * {n_toxic}",
        f"{n_total - n_toxic} - holders + hits": f"({n_total} - holders) * {n_total - n_toxic}",
    }
    half_g = " + ".join(
        f"if({observed} > 0, ({observed}) * ln(({observed}) * {n_total} / ({expected})), 0)"
        for observed, expected in contingency_cells.items()
    )
    toxic_rate = col("hits") / n_toxic
    clean_rate = expr("holders - hits") / (n_total - n_toxic)
    ranked = (
        term_counts.where(toxic_rate >= settings.min_lift * clean_rate)
        .selectExpr("term", f"greatest({half_g}, 0) AS half_g")
        .orderBy(desc("half_g"), "term")
        .toArrow()
    )
    threshold_step = settings.false_discovery_rate / max(term_counts.count(), 1)
    p_values = (math.erfc(math.sqrt(value)) / 2 for value in numbers(ranked["half_g"]))
    n_significant = max(
        (rank for rank, p in enumerate(p_values, 1) if p <= rank * threshold_step),
        default=0,
    )
    return ranked["term"][:n_significant].to_pylist()


def _build_vocabulary(term_counts: DataFrame, telling: list[str]) -> pa.ChunkedArray:
    """Return all terms in the examples, with the significant terms (``telling``) first."""
    significant_terms = pa.array(telling, pa.string())
    all_terms = term_counts.select("term").toArrow()["term"]
    other_terms = all_terms.filter(
        pc.invert(pc.is_in(all_terms, significant_terms))
    ).sort()
    return pa.chunked_array([significant_terms, *other_terms.chunks])


def _term_weights(vectors: DataFrame, vocabulary_size: int, telling: int) -> np.ndarray:
    """Return IDF weights, boosting the first ``telling`` terms and the final entry.

    The final entry is for the pooled words, which are treated as occurring in every document.
    """
    term_counts = vectors.select(explode("terms")).groupBy("col").count().toArrow()
    doc_frequencies = np.zeros(vocabulary_size + 1)
    doc_frequencies[numbers(term_counts["col"])] = numbers(term_counts["count"])
    doc_frequencies[-1] = vectors.count()
    weights = 1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies))
    weights[:telling] *= SIGNIFICANT_TERM_BOOST
    weights[-1] *= SIGNIFICANT_TERM_BOOST
    return weights


def _search(
    vectors: DataFrame, index: Broadcast, k: int, besides: DataFrame | None = None
) -> DataFrame:
    """Return (doc_id, neighbours) for each vector, skipping the documents in ``besides``."""
    if besides is not None:
        vectors = vectors.join(besides, "doc_id", "left_anti")
    return vectors.mapInArrow(
        partial(neighbours.find_neighbours, index=index, k=k), _NEIGHBOURS_SCHEMA
    )


def _vote_level_sql() -> str:
    """Return SQL for the toxic share of the vote weight, quantized from 0 to ``VOTE_LEVELS``.

    A low-weight clean vote is always included as a prior, so no neighbours means level 0.
    """

    def sum_weights_sql(neighbours_sql: str) -> str:
        weight = f"one.cosine / (1 - one.cosine + {VOTE_SMOOTHING}D)"
        return f"aggregate({neighbours_sql}, 0D, (sum, one) -> sum + {weight})"

    toxic_weight = sum_weights_sql("filter(neighbours, one -> one.toxic)")
    total_weight = f"{sum_weights_sql('neighbours')} + 1 / (1 + {VOTE_SMOOTHING}D)"
    return f"int(round({VOTE_LEVELS} * {toxic_weight} / ({total_weight})))"


def _calibrate(examples: DataFrame) -> list[float]:
    """Estimate P(toxic) for each vote level by isotonic regression (pool adjacent violators).

    Each level starts with a fractional pseudocount whose toxic rate equals the level's vote share,
    so that levels with no examples also get a value.
    """
    level_counts = examples.groupBy(expr(_vote_level_sql())).agg(
        F.count("*"), count_if("toxic")
    )
    totals = np.full(VOTE_LEVELS + 1, 0.25)
    positives = totals * np.linspace(0, 1, VOTE_LEVELS + 1)
    for level, count, n_toxic in level_counts.collect():
        totals[level] += count
        positives[level] += n_toxic
    pools: list[np.ndarray] = []
    for pool in np.column_stack([positives, totals, np.ones_like(totals)]):
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    positives, totals, levels_per_pool = np.transpose(pools)
    return np.repeat(positives / totals, levels_per_pool.astype(int)).tolist()

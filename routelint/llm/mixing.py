"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in random order, reshuffled for every epoch.
A document's virtual finish time is its queue's cumulative word count, including that document,
divided by the source's target. Sorting all queues by finish time interleaves them so that every
prefix of the mix has the target proportions. The mix is then truncated at the word budget.

Texts are scanned once, to count words. Prefix sums are computed over range partitions, so no task
has to hold an entire source, and per-source statistics stay in a DataFrame at any cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    least,
    lit,
    map_from_arrays,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)

from routelint.errors import SettingError
from routelint.llm.corpus import WORD_PATTERN, deduplicate_by_id, select_texts
from routelint.llm.staging import stage
from routelint.operators.joins import lookup_join
from routelint.sources.small import literal_array
from routelint.tuning import shuffle_partitions

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """Document sizes, source targets and the sampling schedule for a mix.

    ``documents``: doc_id, source, size. ``sources``: source, source_size, weight, target.
    ``schedule``: one row per document occurrence, with doc_id, size, epoch, finish_time and
    ``position``, the number of words before it in the mix.
    """

    documents: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's source statistics, number of ``copies`` and words ``taken``."""
        copy_counts_df = self.schedule.groupBy("doc_id").agg(expr("count(*) AS copies"))
        usage_df = self.documents.join(copy_counts_df, "doc_id", "left").fillna(
            {"copies": 0}
        )
        usage_df = usage_df.withColumn("taken", expr("copies * size"))
        return lookup_join(usage_df, self.sources, ["source"], match_nulls=True)


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget_share`` times the corpus word count across the values of ``source``.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence
    cycled over the sources in code point order. Null is treated as its own source and sorts last.
    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    by weight. The total and per-source word counts are within about one document of their targets,
    and the result is deterministic.

    Null and empty texts have size 0 and are never sampled. Long documents are never truncated.
    Ties in finish time are broken by ``doc_id``. Null and duplicate ids are handled by
    ``deduplicate_by_id``. Empty input produces an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise SettingError(
            "give weights and a budget that aren't negative, and at least one epoch"
        )
    sizes_df = stage(
        deduplicate_by_id(
            select_texts(documents, col("source").cast("string"))
        ).selectExpr(
            "doc_id", "source", f"bigint(regexp_count(text, r'{WORD_PATTERN}')) AS size"
        )
    )
    sources_df = _with_prefix_sums(
        sizes_df.groupBy("source").agg(expr("sum(size) AS source_size")),
        [asc_nulls_last("source")],
        source_no=lit(1),
        words_before=col("source_size"),
    )
    sources_df = stage(sources_df.withColumn("weight", _source_weight_column(weights)))
    target, budget = _compute_targets(sources_df, budget_share, max_epochs)
    sources_df = sources_df.withColumn("target", target)
    schedule_df = _with_prefix_sums(
        _build_source_queues(sizes_df, sources_df, max_epochs, seed),
        [col("finish_time"), col("doc_id"), col("epoch")],
        position=col("size"),
    )
    schedule_df = schedule_df.where(expr("position + size / 2") <= budget)
    return MixPlan(
        sizes_df,
        sources_df.select("source", "source_size", "weight", "target"),
        schedule_df,
    )


def mix_documents(
    documents: DataFrame, weights: Weights, **options: float
) -> DataFrame:
    """Return the documents with all columns, one row per occurrence scheduled by ``plan_mix``."""
    schedule_df = plan_mix(documents, weights, **options).schedule
    return deduplicate_by_id(documents).join(schedule_df.select("doc_id"), "doc_id")


def _source_weight_column(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return literal_array(weights, "DOUBLE")[
            expr(f"int(source_no % {len(weights)})")
        ]
    named_weights = {
        source: weight for source, weight in weights.items() if source is not None
    }
    weight_map = map_from_arrays(
        literal_array(named_weights, "STRING"),
        literal_array(named_weights.values(), "DOUBLE"),
    )
    source_weight = coalesce(try_element_at(weight_map, "source"), lit(0.0))
    return when(isnull("source"), float(weights.get(None, 0))).otherwise(source_weight)


def _compute_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: int
) -> tuple[Column, float]:
    """Compute each source's target word count, and their sum, by water-filling.

    The level (words per unit of weight) is raised until no additional source reaches its cap.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    budget = budget_share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    level, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        agg_exprs = (
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        capped_count, capped_words, uncapped_weight = (
            sources_df.where(weight > 0).agg(*agg_exprs).fillna(0).first()
        )
        if not uncapped_weight:
            level, budget = math.inf, capped_words
        if not uncapped_weight or capped_count == prev_capped_count:
            return when(weight > 0, least(cap, weight * level)).otherwise(0.0), budget
        level = max(level, (budget - capped_words) / uncapped_weight)
        prev_capped_count = capped_count


def _build_source_queues(
    sizes_df: DataFrame, sources_df: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Return every candidate (document, epoch) pair with its virtual finish time."""
    candidates_df = _with_prefix_sums(
        sizes_df.where("size > 0").selectExpr(
            "*", f"explode(sequence(1, {max_epochs})) AS epoch"
        ),
        [
            asc_nulls_last("source"),
            col("epoch"),
            xxhash64("doc_id", "epoch", lit(seed)),
            col("doc_id"),
        ],
        queued_before=col("size"),
    )
    finish_time = (
        f"(queued_before - {max_epochs} * words_before + size) / target AS finish_time"
    )
    return lookup_join(
        candidates_df, sources_df.where("target > 0"), ["source"], match_nulls=True
    ).selectExpr("doc_id", "size", "epoch", finish_time)


def _with_prefix_sums(
    df: DataFrame, order: list[Column], **amounts: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each of ``amounts``, over the total order ``order``.

    Sums are computed within each range partition, then offset by the totals of earlier partitions.
    The partitions are materialized first, since a second range shuffle would sample different
    boundaries.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartitionByRange(num_partitions, *order)
    partitioned_df = stage(partitioned_df.withColumn("part", spark_partition_id()))
    agg_exprs = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    totals = {
        row.part: row
        for row in partitioned_df.groupBy("part").agg(*agg_exprs).collect()
    }
    running_window = (
        Window.partitionBy("part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {}
    for name, amount in amounts.items():
        partition_sums = (
            totals[part][name] if part in totals else 0
            for part in range(num_partitions)
        )
        offset = literal_array(accumulate(partition_sums, initial=0), "BIGINT")[
            col("part")
        ]
        prefix_sums[name] = offset + F.sum(amount).over(running_window) - amount
    return partitioned_df.withColumns(prefix_sums).drop("part")

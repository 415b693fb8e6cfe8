"""Skew-tolerant running aggregates over ordered groups.

A window function processes each group in a single task. To avoid that, a random sample detects
oversized groups and range-partitions them into slices. Windows run per slice, and the results
are combined with a small table of totals from the preceding slices. The sample only determines
the slice boundaries: every row is processed, and results don't depend on the boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from routelint.functions.values import struct
from routelint.operators.joins import lookup_join
from routelint.operators.search import count_at_most
from routelint.sources.workspace import materialize, materialize_and_count
from routelint.tuning import SLICE_ROWS, shuffle_partitions

# The sample is capped at roughly the larger of these limits, which bounds both broadcasts below.
MAX_SLICES = 20_000
MAX_SLICES_PER_PARTITION = 4

# A group is only split if it reaches both this slice count and this share of an average partition.
MIN_SLICES = 4
MIN_PARTITION_SHARE = 0.25

# SQL templates that merge the preceding slices' total with a running value; either may be null.
_COMBINE = {
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
    "sum": "coalesce({0} + {1}, {0}, {1})",
}


@dataclass(frozen=True)
class Slicing:
    """The oversized groups, each with the sorted array of ``bounds`` at which its slices start."""

    groups: DataFrame
    keys: Sequence[str]
    most_bounds: int

    def locate(self, df: DataFrame, **probes: str) -> DataFrame:
        """Add ``bounds`` (null for unsliced groups) and the slice index of each probe expression."""
        df = lookup_join(
            df, broadcast(self.groups), self.keys, "left", match_nulls=True
        )
        return count_at_most(df, "bounds", self.most_bounds, **probes)

    def assign(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Add each row's ``slice`` index and an ``is_sliced`` flag for rows in oversized groups."""
        with_slices = self.locate(df, slice=struct(order))
        return with_slices.selectExpr(
            *df.columns, "slice", "bounds IS NOT NULL AS is_sliced"
        )


def find_slicing(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Slicing | None:
    """Sample slice boundaries for oversized groups, or return ``None`` if there are none."""
    sample_fraction = 1 / SLICE_ROWS.get(df.sparkSession)
    bounds = df.selectExpr(*keys, f"{struct(order)} AS bound")
    sample, sample_size = materialize_and_count(bounds.sample(sample_fraction, seed=1))
    if sample_size < MIN_SLICES:
        return None
    num_partitions = shuffle_partitions(df.sparkSession)
    target_size = min(
        sample_size, max(MAX_SLICES, MAX_SLICES_PER_PARTITION * num_partitions)
    )
    min_bound_count = max(
        MIN_SLICES, MIN_PARTITION_SHARE * target_size / num_partitions
    )
    groups, oversized_count = materialize_and_count(
        sample.sample(target_size / sample_size, seed=2)
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(bound)) AS bounds"))
        .where(f"size(bounds) >= {min_bound_count}")
    )
    return Slicing(groups, keys, sample_size) if oversized_count else None


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within each group."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        bulk: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group ``df``. If given, ``bulk`` is a cheaper subset used to estimate group sizes."""
        slicing = find_slicing(df if bulk is None else bulk, keys, order)
        if slicing is None:
            return cls(df, keys, order, sliced=False)
        return cls(slicing.assign(df, order), keys, order, sliced=True)

    def where(self, predicate: str) -> OrderedGroups:
        return replace(self, rows=self.rows.where(predicate))

    def preceding(self, **aggregates: tuple[str, str]) -> OrderedGroups:
        """Add aggregates over all preceding rows in the group, which are null for its first row.

        Specify each as ``name=(function, expression)``, where the function is max, min or sum.
        Chained calls share one shuffle and one sort.
        """
        partition_cols = (
            [*self.keys, "is_sliced", "slice"] if self.sliced else self.keys
        )
        df = self.rows.selectExpr(
            "*", *_running_aggregates_sql(aggregates, partition_cols, self.order)
        )
        if self.sliced:
            df = self._add_earlier_slices(df, aggregates)
        return replace(self, rows=df)

    def _add_earlier_slices(self, df: DataFrame, aggregates: dict) -> DataFrame:
        slice_totals = (
            self.rows.where("is_sliced")
            .groupBy(*self.keys, "slice")
            .agg(
                *(
                    F.expr(f"{func}({expr}) AS {name}")
                    for name, (func, expr) in aggregates.items()
                )
            )
        )
        prefix_aggs = {
            f"earlier_{name}": (func, name) for name, (func, _) in aggregates.items()
        }
        prefix_totals = materialize(
            slice_totals.selectExpr(
                *self.keys,
                "slice",
                *_running_aggregates_sql(prefix_aggs, self.keys, ["slice"]),
            )
        )
        combined_cols = {
            name: F.expr(_COMBINE[func].format(total, name))
            for total, (func, name) in prefix_aggs.items()
        }
        joined = lookup_join(
            df,
            broadcast(prefix_totals),
            [*self.keys, "slice"],
            "left",
            match_nulls=True,
        )
        return joined.withColumns(combined_cols).drop(*prefix_aggs)


def label_runs(
    groups: OrderedGroups, start: str, end: str, tolerance: str
) -> DataFrame:
    """Add ``run_start`` to label runs of intervals with gaps of at most ``tolerance``.

    This is the gaps-and-islands pattern. The groups must have ``start`` as their first sort key.
    """
    new_run_start = f"IF({start} - reached <= {tolerance}, NULL, {start})"
    runs = groups.preceding(reached=("max", end)).preceding(
        opened=("max", new_run_start)
    )
    return runs.rows.selectExpr("*", f"coalesce({new_run_start}, opened) AS run_start")


def with_rank(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``rank``, the zero-based row number within each group."""
    running_counts = OrderedGroups.of(df, keys, order).preceding(rank=("sum", "1"))
    return running_counts.rows.selectExpr(*df.columns, "coalesce(rank, 0) AS rank")


def join_exceeded_limits(
    df: DataFrame,
    row_order: tuple[str, str],
    limits: DataFrame,
    limit_order: tuple[str, str],
    keys: Sequence[str],
) -> DataFrame:
    """Join each row to the limits in its group that its value exceeds, without testing all pairs.

    Each order is a (value column, tiebreaker column) pair; the tiebreaker for ``df`` must be an
    integer. The limits below a value form a prefix by rank, counted in one pass over both sides.
    """
    (value_col, row_id_col), (limit_col, _) = row_order, limit_order
    limits = materialize(with_rank(limits, keys, limit_order))
    limit_markers = limits.selectExpr(
        *keys, f"{limit_col} AS {value_col}", f"rank AS {row_id_col}", "rank"
    )
    candidates = (
        OrderedGroups.of(
            df.unionByName(limit_markers, allowMissingColumns=True), keys, row_order
        )
        .preceding(last_rank=("max", "rank"))
        .rows.where("rank IS NULL")
        .selectExpr(*df.columns, "explode(sequence(0L, last_rank)) AS rank")
    )
    return (
        lookup_join(candidates, limits, [*keys, "rank"])
        .where(f"{value_col} > {limit_col}")
        .drop("rank")
    )


def _running_aggregates_sql(
    aggregates: dict, partition_cols: Sequence[str], order: Sequence[str]
) -> list[str]:
    window = (
        f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order)}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return [
        f"{func}({expr}) OVER ({window}) AS {name}"
        for name, (func, expr) in aggregates.items()
    ]

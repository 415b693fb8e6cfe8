"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from routelint.sources.workspace import materialize_and_count
from routelint.tuning import HASHED_ROWS, SLICE_ROWS, shuffle_partitions

ROWS_PER_SALT = 256

# Expected rows sampled per slice (salt bucket), and the maximum slices per key for each shuffle
# partition. Keys outside the top MAX_HOT_KEYS account for too few of the rows to matter.
SAMPLES_PER_SLICE = 16
SLICES_PER_PARTITION = 4
MAX_HOT_KEYS = 20_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. Joining to an aggregate on
    the same key, or aggregating on it afterwards, silently disables that. A null-safe comparison
    is partitioned on derived keys that no other operator shares, so the split is always possible.
    Spark decides whether to broadcast based on size.
    """
    if not match_nulls:
        lookup_df = lookup_df.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    key_aliases = {key: f"looked_up_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    joined = df.join(lookup_df.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop(*key_aliases.values())


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, most_rows: int, key: str, how: str = "inner"
) -> DataFrame:
    """Run a ``lookup_join`` against a table of at most ``most_rows`` rows, salting hot keys.

    AQE splits a partition only once it reaches hundreds of megabytes. Unless the lookup table can
    be broadcast, ``df`` is therefore sampled to find hot keys, including null. Their rows are
    salted across partitions, and the matching lookup rows are replicated for each salt.
    """
    spark = df.sparkSession
    if most_rows > HASHED_ROWS.get(spark):
        hot_keys, hot_key_count = materialize_and_count(_find_hot_keys(df, key))

        def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
            joined = lookup_join(
                side, broadcast(hot_keys), [key], "left", match_nulls=True
            )
            return joined.fillna({"salts": 1}).selectExpr(
                *side.columns, f"{salt_expr} AS salt"
            )

        if hot_key_count:
            salted = add_salt(df, f"pmod(xxhash64({', '.join(df.columns)}), salts)")
            replicated = add_salt(lookup_df, "explode(sequence(0L, salts - 1))")
            replicated = with_join_hint(replicated, most_rows)
            return lookup_join(salted, replicated, [key, "salt"], how).drop("salt")
    return lookup_join(df, with_join_hint(lookup_df, most_rows), [key], how)


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys estimated to exceed ``SLICE_ROWS`` rows, each with its ``salts`` count."""
    spark = df.sparkSession
    slice_rows = SLICE_ROWS.get(spark)
    slice_samples = min(SAMPLES_PER_SLICE, slice_rows)
    max_salts = SLICES_PER_PARTITION * shuffle_partitions(spark)
    return (
        df.select(key)
        .sample(slice_samples / slice_rows, seed=1)
        .groupBy(key)
        .count()
        .where(f"count > {slice_samples}")
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .selectExpr(key, f"least(ceil(count / {slice_samples}), {max_salts}) AS salts")
    )


def salted_join(large_df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may be skewed on both sides.

    AQE splits partitions by input bytes, but here the cost is in the output size. Each key's rows
    in ``large_df`` are salted across partitions, and ``small_df`` is replicated for each salt.
    """
    num_partitions = shuffle_partitions(large_df.sparkSession)
    salt_counts = (
        large_df.groupBy(key)
        .agg(
            expr(f"least(ceil(count(*) / {ROWS_PER_SALT}), {num_partitions}) AS salts")
        )
        .where("salts > 1")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = lookup_join(df, salt_counts, [key], "left").fillna({"salts": 1})
        return joined.selectExpr(*df.columns, f"{salt_expr} AS salt").repartition(
            num_partitions, key, "salt"
        )

    salted = add_salt(large_df, f"pmod(xxhash64({', '.join(large_df.columns)}), salts)")
    replicated = add_salt(small_df, "explode(sequence(0L, salts - 1))")
    return salted.join(replicated.hint("merge"), [key, "salt"]).drop("salt")


def cross_join_dimensions(row_dim: DataFrame, column_dim: DataFrame) -> DataFrame:
    """Return the Cartesian product of two report dimensions.

    The second is hashed into blocks of bounded size, so neither has to fit in a single task.
    """
    column_dim, count = materialize_and_count(column_dim)
    num_blocks = count // ROWS_PER_SALT + 1
    replicated = row_dim.selectExpr(
        "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
    )
    salted = column_dim.selectExpr("*", f"pmod(xxhash64(*), {num_blocks}) AS block")
    return replicated.join(salted, "block").drop("block")


def materialize_with_join_hint(df: DataFrame) -> DataFrame:
    """Materialize a narrow table and add a join hint based on its row count."""
    return with_join_hint(*materialize_and_count(df))


def with_join_hint(df: DataFrame, most_rows: int) -> DataFrame:
    """Add a join hint to an unskewed input of at most ``most_rows`` rows.

    To avoid shuffling or sorting the large side, use a broadcast join if ``df`` is small, or a
    shuffle hash join if its partitions are. Otherwise, fall back to a sort-merge join.
    """
    max_hash_rows = HASHED_ROWS.get(df.sparkSession)
    if most_rows <= max_hash_rows:
        return broadcast(df)
    if most_rows <= max_hash_rows * shuffle_partitions(df.sparkSession):
        return df.hint("shuffle_hash")
    return df

"""Bloom filter for pre-filtering a table by key without shuffling it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from routelint.sources.workspace import materialize
from routelint.tuning import HASHED_ROWS

BITS_PER_KEY = 3


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a table of 64-bit words, broadcastable regardless of key count.

    There are no false negatives, and null keys never match. The false positive rate grows with
    the number of keys, but rows with equal keys always get the same result.
    """

    words: DataFrame
    passes: str

    @classmethod
    def of(cls, df: DataFrame, key: str) -> BloomFilter:
        """Build a filter on column ``key``. Filtered tables must have it, with the same type."""
        word_index = (
            f"pmod(xxhash64({key}), {max(HASHED_ROWS.get(df.sparkSession), 1)})"
        )
        bit_mask = " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {58 - 6 * n}) & 63))"
            for n in range(BITS_PER_KEY)
        )
        words = (
            df.where(f"{key} IS NOT NULL")
            .groupBy(expr(f"{word_index} AS word_no"))
            .agg(expr(f"bit_or({bit_mask}) AS word_bits"))
        )
        might_contain = f"{key} IS NOT NULL AND {word_index} = word_no AND (({bit_mask}) & ~word_bits) = 0"
        return cls(broadcast(materialize(words)), might_contain)

    def sift(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return df.join(self.words, expr(self.passes), "semi")

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column that is true where the row's key may be in the filter."""
        joined = df.join(self.words, expr(self.passes), "left")
        return joined.selectExpr(*df.columns, f"word_no IS NOT NULL AS {output_col}")

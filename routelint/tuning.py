"""Size thresholds for tuning physical plans. They never affect results.

Each can be set per session as ``spark.routelint.<name>``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Average number of rows in one slice of an oversized ordered group.
SLICE_ROWS = IntSetting("spark.routelint.sliceRows", 50_000)

# Maximum segments per grid cell before the cell is subdivided and salted.
CELL_SEGMENTS = IntSetting("spark.routelint.cellSegments", 2_048)

# Maximum rows in a join's hash table, whether broadcast or built by a task.
HASHED_ROWS = IntSetting("spark.routelint.hashedRows", 300_000)

# Maximum point-segment pairs per join key before a search tree replaces the plain join.
KEY_PAIRS = IntSetting("spark.routelint.keyPairs", 30_000_000)

# Maximum edges that one task holds in memory while it contracts or searches its graph partition.
TASK_LINKS = IntSetting("spark.routelint.taskLinks", 200_000)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

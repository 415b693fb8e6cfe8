"""Spatial joins between segments, implemented as equi-joins on grid cells.

Each segment is exploded to the cells within half the search distance of it, so any two segments
within that distance share at least one cell. Statistics are collected for both sides first. They
are used to size the join and to detect pairs that need a separate plan:

* Segments too long for the grid are joined in coarser tiers, to which shorter ones are replicated.
* Hot cells are subdivided, and any that remain skewed are salted across many tasks.

All other pairs use the default plan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from routelint.functions.planar import Segment, boxes_within, segments_within
from routelint.functions.values import double
from routelint.operators.joins import lookup_join, materialize_with_join_hint
from routelint.operators.segments import COORDINATES
from routelint.operators.sieve import BloomFilter
from routelint.sources.workspace import materialize
from routelint.tuning import CELL_SEGMENTS, HASHED_ROWS, shuffle_partitions

# The two sides of a join.
A = Segment.of("a.")
B = Segment.of("b.")

# Cell width in the finest tier, and the factor by which it grows with each coarser tier.
CELL_M = 256
MAX_TIER = 126
MAX_SUBDIVISION = 4096

# Expected number of segments sampled from a cell at the skew threshold.
SKEW_SAMPLE_HITS = 32

# Skew is tolerated until hot cells produce this many pairs per row of the whole set,
# or one cell exceeds the threshold by this factor.
SKEW_PAIRS_PER_ROW = 32
SKEW_TOLERANCE_FACTOR = 4

# A side this many times smaller than the other is worth broadcasting. If it is too large for
# that, a Bloom filter of its cells can prefilter the other, up to this many cells per filter word.
SIZE_IMBALANCE_RATIO = 4
CELLS_PER_WORD = 64

# Above this many partitions, use a sort-merge join, which can spill, instead of a hash join.
MAX_HASH_PARTITIONS = 20_000

_EXTENT = "greatest(abs(x2 - x1), abs(y2 - y1))"

# Very large coordinates require tier 2 or higher, so that cell indices stay exact.
_COORDINATE_MAGNITUDE = "greatest(abs(x1), abs(y1))"
_SCALE = f"greatest({_EXTENT}, IF({_COORDINATE_MAGNITUDE} > 1e10D, {_COORDINATE_MAGNITUDE} / {CELL_M}, 0D))"
_TIER = f"""
    IF({_SCALE} <= {CELL_M**2}, 0, int(least(log({CELL_M}, {_SCALE}) - 1, {MAX_TIER})))"""


@dataclass(frozen=True)
class SegmentSet:
    """Segment rows (x1, y1, x2, y2) and the statistics used to plan their joins."""

    rows: DataFrame
    keys: Sequence[str]
    cell_rows: int
    fullest_cell: int
    tiers: frozenset[int]
    long_segments: int
    crowded: bool

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str] = ()) -> SegmentSet:
        """Collect size and skew statistics. Only segments with equal ``keys`` will be joined.

        Every segment is counted. To estimate cell sizes, each segment in a random sample is also
        assigned to one cell that it passes through.
        """
        threshold, sample_rate = _skew_threshold_and_sample_rate(rows)
        width = f"IF(tier = 0, {CELL_M}, pow({CELL_M}, tier + 1))"
        cell_indices = [
            f"floor(({axis}1 * (1 - along) + {axis}2 * along) / width)" for axis in "xy"
        ]
        sampled_cell = f"IF(draw < cells * {double(sample_rate)}, xxhash64({', '.join([*keys, *cell_indices])}), NULL)"
        stats = (
            rows.selectExpr(*keys, *COORDINATES, f"{_TIER} AS tier")
            .selectExpr("*", f"{width} AS width", "rand(1) AS draw", "rand(2) AS along")
            .selectExpr(
                "*",
                "1 + abs(x2 / width - x1 / width) + abs(y2 / width - y1 / width) AS cells",
            )
            .groupBy("tier", expr(f"{sampled_cell} AS cell"))
            .agg(expr("sum(cells) AS cells"), expr("count(*) AS draws"))
            .selectExpr(
                "*", f"IF(cell IS NULL, 0, draws / {double(sample_rate)}) AS load"
            )
            .selectExpr(
                "ceil(coalesce(sum(cells), 0)) AS cell_rows",
                "collect_set(nullif(tier, 0)) AS tiers",
                "coalesce(sum(IF(tier > 0, draws, 0)), 0) AS long_segments",
                f"ceil(coalesce(sum(IF(tier = 1, cells, 0)), 0)) * {CELL_M} AS tier_one_rows",
                "ceil(coalesce(max(load), 0)) AS fullest",
                f"coalesce(sum(IF(load > {threshold}, load * load, 0)), 0) AS crowded_pairs",
            )
            .first()
        )
        is_skewed = (
            stats.crowded_pairs > SKEW_PAIRS_PER_ROW * stats.cell_rows
            or stats.fullest > SKEW_TOLERANCE_FACTOR * threshold
        )
        tiers = frozenset(stats.tiers)
        cell_rows = stats.cell_rows
        # A few tier 1 segments are cheaper to process in tier 0 than in a separate join.
        if stats.tier_one_rows <= max(cell_rows / SIZE_IMBALANCE_RATIO, threshold):
            tiers = tiers - {1}
            cell_rows = cell_rows + stats.tier_one_rows
        return cls(
            rows, keys, cell_rows, stats.fullest, tiers, stats.long_segments, is_skewed
        )

    @property
    def tier(self) -> str:
        """SQL expression for a segment's tier: one of the set's coarse ``tiers``, otherwise 0."""
        coarse_tiers = ", ".join(map(str, sorted(self.tiers)))
        return f"IF({_TIER} IN ({coarse_tiers}), {_TIER}, 0)" if coarse_tiers else "0"

    def subset(self, rows: DataFrame) -> SegmentSet:
        """Wrap a subset of these segments, reusing the existing statistics."""
        return replace(self, rows=rows)

    def carrying(self, *columns: str) -> SegmentSet:
        """Select the given column expressions along with the join keys and coordinates."""
        return self.subset(self.rows.selectExpr(*self.keys, *columns, *COORDINATES))


class _JoinPart(NamedTuple):
    """One branch of a spatial join: two inputs keyed by ``cell``, and the join type to use."""

    left: DataFrame
    right: DataFrame
    how: str


def join_near(
    a: SegmentSet,
    b: SegmentSet,
    max_distance: float,
    predicate: str = "true",
    how: str = "inner",
    skip_joined: bool = False,
) -> DataFrame:
    """Join segments that are at most ``max_distance`` apart; see ``join_candidates``."""
    condition = f"({predicate}) AND {segments_within(A, B, max_distance)}"
    return join_candidates(a, b, max_distance, condition, how, skip_joined)


def join_candidates(
    a: SegmentSet,
    b: SegmentSet,
    max_distance: float,
    condition: str,
    how: str = "inner",
    skip_joined: bool = False,
) -> DataFrame:
    """Inner or semi join on a condition that only segments within ``max_distance`` can satisfy.

    An inner join's columns are ``a.<name>`` and ``b.<name>``. A pair appears once per shared cell,
    and a semi join may also return duplicates. With ``skip_joined``, pairs that share an endpoint
    may be omitted in hot cells.
    """
    padding = max_distance / 2
    same_cell = " AND ".join(f"a.{key} = b.{key}" for key in ("cell", *a.keys))
    join_condition = expr(
        f"{same_cell} AND {boxes_within(A, B, max_distance)} AND ({condition})"
    )
    parts = [
        part.left.alias("a").join(part.right.alias("b"), join_condition, part.how)
        for part in (
            *_plan_fine_joins(a, b, padding, how, skip_joined),
            *_plan_coarse_joins(a, b, padding, how),
        )
    ]
    if len(parts) == 1 and how == "inner":
        return parts[0]
    columns = ["a.*"] if how == "semi" else ["struct(a.*) AS a", "struct(b.*) AS b"]
    return reduce(DataFrame.union, (part.selectExpr(*columns) for part in parts))


def explode_to_cells(
    segments: DataFrame, width: str, padding: float, subdivisions: str | None = None
) -> DataFrame:
    """Return one row per segment and cell (``cell_x``, ``cell_y``) within ``padding`` of it.

    Cells are generated along the segment one grid column at a time, so their number grows with its
    length rather than its bounding box area. If the rows already have a cell, ``subdivisions`` is
    the number of subcells per axis, and only those inside the parent cell are emitted.
    """
    margin = f"({double(padding)} + {width} * 1e-6D)"

    def explode_indices(axis: str, low: str, high: str) -> str:
        first = f"floor((least({low}, {high}) - {margin}) / {width})"
        last = f"floor((greatest({low}, {high}) + {margin}) / {width})"
        if subdivisions is None:
            return f"explode(sequence({first}, {last}, 1L)) AS square_{axis}"
        first = f"greatest({first}, cell_{axis} * {subdivisions})"
        last = f"least({last}, (cell_{axis} + 1) * {subdivisions} - 1)"
        return f"explode(IF({first} <= {last}, sequence({first}, {last}), NULL)) AS square_{axis}"

    def fraction_at(x: str, if_vertical: int) -> str:
        return f"IF(x1 = x2, {if_vertical}, least(1D, greatest(0D, ({x} - x1) / (x2 - x1))))"

    passthrough_columns = [
        column for column in segments.columns if column not in ("cell_x", "cell_y")
    ]
    return (
        segments.selectExpr("*", explode_indices("x", "x1", "x2"))
        .selectExpr(
            "*",
            fraction_at(f"square_x * {width} - {margin}", 0) + " AS enters",
            fraction_at(f"(square_x + 1) * {width} + {margin}", 1) + " AS leaves",
        )
        .selectExpr(
            "*",
            explode_indices(
                "y",
                "y1 * (1 - enters) + y2 * enters",
                "y1 * (1 - leaves) + y2 * leaves",
            ),
        )
        .selectExpr(*passthrough_columns, "square_x AS cell_x", "square_y AS cell_y")
    )


def explode_to_regions(
    side: SegmentSet, width_m: float, padding: float = 0.0
) -> DataFrame:
    """Return one row per segment and square region (``district``) within ``padding`` of it.

    A segment too long for the grid is emitted once, with a null ``district``.
    """
    cells = explode_to_cells(
        side.rows.where(f"{side.tier} = 0"), double(width_m), padding
    )
    keyed = cells.selectExpr(*side.rows.columns, "xxhash64(cell_x, cell_y) AS district")
    return keyed.unionByName(
        side.rows.where(f"{side.tier} > 0"), allowMissingColumns=True
    )


def _skew_threshold_and_sample_rate(rows: DataFrame) -> tuple[int, float]:
    """Return the segment threshold for a hot cell and the sample rate needed to detect one."""
    threshold = CELL_SEGMENTS.get(rows.sparkSession)
    return threshold, min(1.0, SKEW_SAMPLE_HITS / threshold)


def _key_by_cell(
    side: SegmentSet, rows: DataFrame, width: str, padding: float
) -> DataFrame:
    # Hash collisions only add candidate pairs, which the join condition filters out.
    cell_key = f"xxhash64({', '.join([*side.keys, width, 'cell_x', 'cell_y'])})"
    return explode_to_cells(rows, width, padding).selectExpr("*", f"{cell_key} AS cell")


def _select_join_columns(rows: DataFrame, side: SegmentSet) -> DataFrame:
    # Without null checks the join's generated method stays small enough for the JIT compiler.
    columns = [
        f"coalesce({c}, 0D) AS {c}" if c in COORDINATES else c
        for c in side.rows.columns
    ]
    return rows.selectExpr("cell", *columns)


def _plan_fine_joins(
    a: SegmentSet, b: SegmentSet, padding: float, how: str, skip_joined: bool
) -> Iterator[_JoinPart]:
    """Plan the joins for the finest tier: one for hot cells, if any, and one for the rest."""
    width = double(CELL_M)
    sides = [
        _key_by_cell(side, side.rows.where(f"{side.tier} = 0"), width, padding)
        for side in (a, b)
    ]
    spark = a.rows.sparkSession
    if (
        (a.crowded and b.crowded)
        or a.fullest_cell * b.fullest_cell
        > (SKEW_TOLERANCE_FACTOR * CELL_SEGMENTS.get(spark)) ** 2
        or max(a.fullest_cell, b.fullest_cell) > HASHED_ROWS.get(spark)
    ):
        sides = [df.withColumn("width", expr(width)) for df in sides]
        hot_cells = materialize_with_join_hint(_find_hot_cells(*sides))
        left, right = (
            materialize(lookup_join(df, hot_cells, ["cell"], "semi")) for df in sides
        )
        if skip_joined and a.crowded:
            left, right = _rekey_to_skip_probe_pairs(*_mark_hub_segments(left, right))
        yield _plan_skew_join(left, right, a, b, padding, how)
        sides = [lookup_join(df, hot_cells, ["cell"], "anti") for df in sides]
    yield _plan_by_size(*map(_select_join_columns, sides, (a, b)), a, b, how)


def _plan_coarse_joins(
    a: SegmentSet, b: SegmentSet, padding: float, how: str
) -> Iterator[_JoinPart]:
    """Plan the joins for pairs with a long segment, using the cells of the longer segment's tier.

    If there are few long segments, they are broadcast to avoid shuffling the large probe side.
    """
    broadcast_threshold = min(CELL_SEGMENTS.get(a.rows.sparkSession), CELL_M)
    if a.tiers:
        build = _key_by_tier_cell(a, a.tiers, "=", padding)
        probe = _key_by_tier_cell(b, a.tiers, "<=", padding)
        if a.long_segments <= broadcast_threshold:
            yield _JoinPart(
                broadcast(_select_join_columns(build, a)),
                _select_join_columns(probe, b),
                "inner",
            )
        else:
            yield _plan_skew_join(build, probe, a, b, padding, how)
    if b.tiers:
        probe = _key_by_tier_cell(a, b.tiers, "<", padding)
        build = _key_by_tier_cell(b, b.tiers, "=", padding)
        if b.long_segments <= broadcast_threshold:
            yield _JoinPart(
                _select_join_columns(probe, a),
                broadcast(_select_join_columns(build, b)),
                how,
            )
        else:
            yield _plan_skew_join(probe, build, a, b, padding, how)


def _plan_skew_join(
    left: DataFrame,
    right: DataFrame,
    a: SegmentSet,
    b: SegmentSet,
    padding: float,
    how: str,
) -> _JoinPart:
    left, right = _salt_hot_cells(*_subdivide_hot_cells(left, right, padding), a, b)
    return _JoinPart(
        _select_join_columns(left, a), _select_join_columns(right, b).hint("merge"), how
    )


def _plan_by_size(
    left: DataFrame, right: DataFrame, a: SegmentSet, b: SegmentSet, how: str
) -> _JoinPart:
    """Choose the join strategy from the statistics, as Spark's estimates ignore exploded rows."""
    spark = left.sparkSession
    max_hash_rows = HASHED_ROWS.get(spark)
    # Only an inner join can build its hash table from the left side.
    how = "inner" if a.cell_rows <= b.cell_rows / SIZE_IMBALANCE_RATIO else how
    build_left = how == "inner" and a.cell_rows < b.cell_rows
    build, probe = (left, right) if build_left else (right, left)
    build_rows, probe_rows = (
        side.cell_rows for side in ((a, b) if build_left else (b, a))
    )
    if build_rows <= min(max_hash_rows, probe_rows / SIZE_IMBALANCE_RATIO):
        build = broadcast(build)
    else:
        if build_rows <= min(
            max_hash_rows * CELLS_PER_WORD, probe_rows / SIZE_IMBALANCE_RATIO
        ):
            probe = BloomFilter.of(build, "cell").sift(probe)
        target_partitions = math.ceil(
            max(build_rows, probe_rows / SIZE_IMBALANCE_RATIO) / max_hash_rows
        )
        max_partitions = max(MAX_HASH_PARTITIONS, shuffle_partitions(spark))
        num_partitions = max(
            min(target_partitions, max_partitions),
            spark.sparkContext.defaultParallelism,
        )
        strategy = "shuffle_hash" if target_partitions <= max_partitions else "merge"
        build = build.repartition(num_partitions, "cell", *a.keys).hint(strategy)
        probe = probe.repartition(num_partitions, "cell", *a.keys)
    return _JoinPart(build, probe, how) if build_left else _JoinPart(probe, build, how)


def _key_by_tier_cell(
    side: SegmentSet, tiers: frozenset[int], operator: str, padding: float
) -> DataFrame:
    """Key segments by cell in each of ``tiers`` for which ``<segment tier> <operator> <tier>``."""
    tiered = (
        side.rows.selectExpr(
            "*", f"explode(array({', '.join(map(str, sorted(tiers)))})) AS tier"
        )
        .where(f"{side.tier} {operator} tier")
        .selectExpr("*", f"pow({CELL_M}, tier + 1) AS width")
    )
    return _key_by_cell(side, tiered, "width", padding)


def _rekey_to_skip_probe_pairs(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rekey cells so that all pairs still match, except two probe-only (``is_guest``) rows.

    ``is_guest`` is null in cells that cannot have such rows, so they need no replication.
    """
    right = right.selectExpr(
        "*", "explode(IF(NOT is_guest, array(false, true), array(false))) AS for_guests"
    )
    return (
        left.withColumn("cell", expr("xxhash64(cell, is_guest IS TRUE)")),
        right.withColumn("cell", expr("xxhash64(cell, for_guests)")).drop("for_guests"),
    )


def _mark_hub_segments(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Set ``is_guest`` on segments that make a cell hot by all sharing one endpoint (the hub)."""
    hubs = materialize(
        left.selectExpr("cell", "stack(2, x1, y1, x2, y2) AS (x, y)")
        .groupBy("cell", "x", "y")
        .count()
        .where(f"count > {CELL_SEGMENTS.get(left.sparkSession)}")
        .groupBy("cell")
        .agg(expr("max(struct(count, x, y)) AS hub"))
    )
    ends_at_hub = expr("x1 = hub.x AND y1 = hub.y OR x2 = hub.x AND y2 = hub.y")
    left, right = (
        lookup_join(df, hubs, ["cell"], "left")
        .withColumn("is_guest", ends_at_hub)
        .drop("hub")
        for df in (left, right)
    )
    return left, right


def _find_hot_cells(
    left: DataFrame, right: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the cells with too many pairs or segments, with ``extra_columns`` for each."""
    relative_extent = f"least({_EXTENT} / width, 1D) AS share"
    combined = left.selectExpr(
        "cell", "width", relative_extent, "true AS is_left"
    ).union(right.selectExpr("cell", "width", relative_extent, "false"))
    threshold, sample_rate = _skew_threshold_and_sample_rate(left)
    sampled = combined.sample(sample_rate, seed=3)
    cell_stats = sampled.groupBy("cell").agg(
        expr(f"greatest(count_if(is_left) / {double(sample_rate)}, 1) AS left_rows"),
        expr(
            f"greatest(count_if(NOT is_left) / {double(sample_rate)}, 1) AS right_rows"
        ),
        expr("avg(share) AS share"),
        expr("min(width) AS width"),
    )
    is_oversized = (
        f"greatest(left_rows, right_rows) > {HASHED_ROWS.get(left.sparkSession)}"
    )
    hot_cells = cell_stats.where(
        f"left_rows * right_rows > {threshold**2} OR {is_oversized}"
    )
    return hot_cells.selectExpr("cell", *extra_columns)


def _subdivide_hot_cells(
    left: DataFrame, right: DataFrame, padding: float
) -> tuple[DataFrame, DataFrame]:
    """Split hot cells into subcells roughly the size of their padded segments."""
    ideal_subdivisions = f"1 / greatest(share + {double(2 * padding)} / width, {double(1 / MAX_SUBDIVISION)})"
    subdivisions = (
        f"shiftleft(1L, int(log2(greatest({ideal_subdivisions}, 1D)))) AS parts"
    )
    hot_cells = materialize(_find_hot_cells(left, right, subdivisions))

    def subdivide(rows: DataFrame) -> DataFrame:
        rows = lookup_join(rows, hot_cells, ["cell"], "left").fillna({"parts": 1})
        rows = explode_to_cells(
            rows.withColumn("width", expr("width / parts")), "width", padding, "parts"
        )
        return rows.withColumn("cell", expr("xxhash64(cell, cell_x, cell_y)"))

    return subdivide(left), subdivide(right)


def _salt_hot_cells(
    left: DataFrame, right: DataFrame, a: SegmentSet, b: SegmentSet
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of each hot cell into blocks, with one join key per pair of blocks."""
    block_size = CELL_SEGMENTS.get(left.sparkSession)
    block_counts = [
        f"ceil({side}_rows / {block_size}) AS {side}_blocks"
        for side in ("left", "right")
    ]
    hot_cells = materialize(_find_hot_cells(left, right, *block_counts))

    def add_salt(
        rows: DataFrame, side: SegmentSet, prefix: str, other_prefix: str
    ) -> DataFrame:
        rows = lookup_join(rows, hot_cells, ["cell"], "left").fillna(
            1, ["left_blocks", "right_blocks"]
        )
        rows = rows.selectExpr(
            "*",
            f"pmod(xxhash64({', '.join(side.rows.columns)}), {prefix}_blocks) AS {prefix}_block",
            f"explode(sequence(0L, {other_prefix}_blocks - 1)) AS {other_prefix}_block",
        )
        return rows.withColumn("cell", expr("xxhash64(cell, left_block, right_block)"))

    return add_salt(left, a, "left", "right"), add_salt(right, b, "right", "left")

"""Multi-layer interval overlay that avoids joining intervals to the subintervals they cover."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routelint.kernels.intervals import overlay_groups
from routelint.operators.ordered import Slicing, find_slicing

_COLUMNS = ("key", "slice", "layer_no", "low", "high", "priority", "value")


def overlay(intervals: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Split each key's range at all endpoints and give each covered subinterval a value per layer.

    Intervals are (key, layer_no, low, high, priority, value) with ``low < high``. Overlaps within
    a layer resolve to the highest priority. Returns key, low, high and the ``layers`` columns.
    """
    endpoints = intervals.selectExpr("key", "explode(array(low, high)) AS cut")
    slicing = find_slicing(endpoints, ["key"], ["cut"])
    sliced_intervals = (
        _clip_to_slices(intervals, slicing)
        if slicing
        else intervals.selectExpr("*", "0 AS slice")
    )
    layer_schema = ", ".join(f"{layer} INT" for layer in layers)
    return (
        sliced_intervals.selectExpr(*_COLUMNS)
        .repartition("key", "slice")
        .sortWithinPartitions("key", "slice")
        .mapInArrow(
            partial(overlay_groups, layers=list(layers)),
            f"key STRING, low DOUBLE, high DOUBLE, {layer_schema}",
        )
    )


def _clip_to_slices(intervals: DataFrame, slicing: Slicing) -> DataFrame:
    """Split intervals at slice boundaries, which are existing endpoints and add no subintervals."""
    starts_on_bound = "first < last AND low = get(bounds, first - 1).cut"
    with_slices = slicing.locate(
        intervals, first="named_struct('cut', low)", last="named_struct('cut', high)"
    ).withColumn("first", expr(f"IF({starts_on_bound}, first - 1, first)"))
    end_slices_expr = """
        array(
            named_struct('slice', first, 'since', low,
                'until', least(high, get(bounds, first).cut)),
            named_struct('slice', last, 'since', IF(first < last, bounds[last - 1].cut, high),
                'until', high))"""
    partial_slices = (
        with_slices.selectExpr(
            "key", "layer_no", "priority", "value", f"inline({end_slices_expr})"
        )
        .where("since < until")
        .withColumnsRenamed({"since": "low", "until": "high"})
    )
    return partial_slices.unionByName(_resolve_spanning_intervals(with_slices, slicing))


def _resolve_spanning_intervals(intervals: DataFrame, slicing: Slicing) -> DataFrame:
    """Return the highest-priority interval that spans the whole slice, per slice and layer.

    As in a sparse table, a range of slices is the union of two runs of power-of-two length. There
    are few distinct runs, so they are aggregated before being exploded into individual slices.
    """
    top_priority_aggs = [
        expr("max(priority) AS priority"),
        expr("max_by(value, priority) AS value"),
    ]
    spans = (
        intervals.where("bounds IS NOT NULL AND last - first > 1")
        .selectExpr("*", "shiftleft(1, int(log2(last - first - 1))) AS run")
        .selectExpr("*", "explode(array(first + 1, last - run)) AS start")
        .groupBy("key", "layer_no", "start", "run")
        .agg(*top_priority_aggs)
        .selectExpr("*", "explode(sequence(start, start + run - 1)) AS slice")
        .groupBy("key", "layer_no", "slice")
        .agg(*top_priority_aggs)
    )
    slices = slicing.groups.selectExpr(
        "key",
        """inline(transform(bounds, (bound, i) ->
            named_struct('slice', i, 'low', get(bounds, i - 1).cut, 'high', bound.cut)))""",
    )
    return spans.join(slices.where("low < high"), ["key", "slice"])

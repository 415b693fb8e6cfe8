"""Binary search over a sorted array column, compatible with whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import DataFrame


def count_at_most(
    rows: DataFrame,
    array_col: str,
    max_length: int,
    field: str | None = None,
    **probes: str,
) -> DataFrame:
    """Add a column per probe, counting the elements of the sorted ``array_col`` <= its value.

    ``max_length`` bounds the array's length, and ``field`` selects the sort key of struct elements.
    The search is unrolled into one projection per bit instead of using a higher-order function.
    That keeps it in the same codegen stage as the join supplying the array, which avoids a copy.
    """
    input_cols = rows.columns
    field_accessor = f".{field}" if field else ""
    rows = rows.selectExpr("*", *(f"0 AS {name}" for name in probes))
    for bit in reversed(range(max_length.bit_length())):
        step = 1 << bit
        step_exprs = [
            f"{name} + IF(get({array_col}, {name} + {step - 1}){field_accessor} <= {probe}, {step}, 0) AS {name}"
            for name, probe in probes.items()
        ]
        rows = rows.selectExpr(*input_cols, *step_exprs)
    # The generator blocks predicate pushdown, which would double a filter's size at every step.
    output_cols = ", ".join(probes)
    return rows.selectExpr(
        *input_cols, f"inline(array(struct({output_cols}))) AS ({output_cols})"
    )

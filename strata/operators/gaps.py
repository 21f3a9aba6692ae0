"""Gap from each row's value to the neighbouring rows' values in a total order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def neighbour_gaps(df: DataFrame, key: str, value: str, descending: bool = False) -> DataFrame:
    """Add ``next_diff`` and ``prev_diff`` for the order (value, key) and sort by it.

    Ascending: ``next_diff = next.value - value`` and ``prev_diff = value - prev.value``.
    Descending: the operands swap, so both gaps stay >= 0. The first row has a NULL
    ``prev_diff`` and the last a NULL ``next_diff``. ``key`` must be unique and not NULL.

    A plain ``lead``/``lag`` over the whole table runs in one task. Rows that tie on ``value``
    are adjacent and their gaps are 0, so only the distinct values need a window: for counts
    over N rows there are at most about sqrt(2N) of them. Each value level keeps its smallest
    and largest key, the window runs over the levels, and the levels are joined back (AQE
    broadcasts them when their measured size is small, and shuffles otherwise).
    """
    levels = df.groupBy(value).agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.orderBy(order)
    levels = levels.select(
        value, "_first", "_last",
        F.lead(value).over(w).alias("_next"),
        F.lag(value).over(w).alias("_prev"),
    )
    if descending:
        to_next = F.col(value) - F.col("_next")
        from_prev = F.col("_prev") - F.col(value)
    else:
        to_next = F.col("_next") - F.col(value)
        from_prev = F.col(value) - F.col("_prev")
    out = df.join(levels, value, "inner").select(
        *df.columns,
        F.when(F.col(key) == F.col("_last"), to_next).otherwise(F.lit(0)).cast("bigint").alias("next_diff"),
        F.when(F.col(key) == F.col("_first"), from_prev).otherwise(F.lit(0)).cast("bigint").alias("prev_diff"),
    )
    return out.orderBy(order, F.col(key).asc())

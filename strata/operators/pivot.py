"""Cross-tabulate counts over a fixed list of values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_counts(df: DataFrame, key: str, by: str, counted: str, values: list[int],
                 labels: list[str]) -> DataFrame:
    """One row per ``key``; column ``labels[i]`` counts non-NULL ``counted`` where ``by = values[i]``.

    Rows whose ``by`` is NULL or outside ``values`` add to no cell but keep their key's row.
    Empty cells are 0 (Spark's pivot leaves them NULL). Written as conditional counts, one
    aggregate with a map-side partial step, rather than ``pivot`` with its extra distinct pass.
    """
    cells = [
        F.count(F.when(F.col(by) == F.lit(v), F.col(counted))).cast("bigint").alias(label)
        for v, label in zip(values, labels)
    ]
    return df.groupBy(key).agg(*cells)

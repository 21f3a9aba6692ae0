"""NOT NULL guards that fail a load instead of writing a NULL into a required column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_not_null(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Replace each required column with itself or a raised error when it is NULL.

    The guard lives in the projection that is written, so any action that materialises the rows
    (a write or a collect) fails the load; a bare ``count()`` may prune it.
    """
    out = df
    for c in columns:
        msg = f"NULL in required column {table}.{c}"
        out = out.withColumn(c, F.coalesce(F.col(c), F.raise_error(F.lit(msg)).cast(df.schema[c].dataType)))
    return out

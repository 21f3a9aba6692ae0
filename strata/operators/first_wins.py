"""Keep one row per key: the one with the smallest ordering value (first write wins)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: str, carry: list[str]) -> DataFrame:
    """One row per ``keys``: the ``carry`` columns of the row with the smallest ``order``.

    Planned as one aggregate with a map-side partial step (sort-based, since the winning row
    travels in the aggregation buffer), so a key fetched many times (or a hot key holding a
    large share of the rows) is collapsed to one row per task before the shuffle; rows that are
    exact copies are harmless since any of them wins alike.
    """
    winner = F.min_by(F.struct(*[F.col(c) for c in carry]), F.col(order)).alias("_w")
    return (
        df.groupBy(*keys)
        .agg(F.min(order).alias(order), winner)
        .select(*keys, order, *[F.col("_w")[c].alias(c) for c in carry if c != order])
    )


def not_yet_present(candidates: DataFrame, present: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows of ``candidates`` whose key is absent from ``present`` (a left anti join)."""
    if present is None:
        return candidates
    return candidates.join(present.select(*keys).distinct(), on=keys, how="left_anti")

"""Dense surrogate ids for link tables, assigned without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_link_ids(df: DataFrame, start: int = 0, name: str = "link_id") -> DataFrame:
    """Prepend ``name`` holding distinct whole numbers ``start+1 .. start+N`` over the rows.

    A global ``row_number`` would pull every row into one task. Instead the rows are first made
    stable with a reliable ``checkpoint()`` (into the session's checkpoint folder), so that each
    row keeps its partition and position whenever the plan is evaluated; then each partition's
    size is counted, turned into an offset over the (few) partitions, and the offsets are
    broadcast back. The broadcast holds one row per partition.
    """
    stable = df.checkpoint(eager=True)
    tagged = stable.withColumn("_part", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    link = (F.lit(start).cast("bigint") + F.col("_off") + within + 1).alias(name)
    return tagged.join(F.broadcast(offsets), "_part").select(link, *df.columns)

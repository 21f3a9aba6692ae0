"""The four marts by name, for every session, following each load.

All marts of one state of the warehouse are written to one folder. One view in the catalog names the
current folder, and the marts are views on that one, so moving it moves all four at once. Once the marts of
a warehouse are published, every load renews them. A folder that is no longer current stays until it is
removed by whoever runs the warehouse; readers may still be on it.
"""

from __future__ import annotations

import hashlib
import threading
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import marts as M
from strata.plans.specs import TABLES
from strata.plans.stored import VERSIONS, consumed, table_or_empty
from strata.sources.landing import Layout, read_if_exists

DATABASE = "default"
CURRENT = f"{DATABASE}.published_marts"
# The order in which each mart is read.
ORDER = {
    "mart_category_counts": "member_count, category",
    "mart_skill_counts": "member_count DESC, skill",
    "mart_entity_scores": "score DESC NULLS LAST, entity",
    "mart_category_by_era": "category",
}
MARTS = tuple(ORDER)
_ONE_AT_A_TIME = threading.Lock()  # streams of one application renew the marts one after another


def mart_frames(w: M.Warehouse) -> dict[str, DataFrame]:
    return {
        "mart_category_counts": M.category_counts(w["categories"], w["category_members"]),
        "mart_skill_counts": M.skill_counts(w["skill_members"]),
        "mart_entity_scores": M.entity_scores(w["entity_stats"]),
        "mart_category_by_era": M.category_by_era(M.entries_of(w)),
    }


def warehouse_of(spark: SparkSession, layout: Layout) -> M.Warehouse:
    """All loaded warehouse tables, without link ids."""
    return M.Warehouse({name: table_or_empty(spark, layout, name, link_ids=False) for name in TABLES})


def warehouse_state(spark: SparkSession, layout: Layout) -> str:
    """A name for what the tables hold: it changes with every batch loaded and every version swapped in."""
    loaded = [tuple(r) for r in consumed(spark, layout).groupBy("table_name").agg(F.count("batch"), F.max("batch")).collect()]
    versions = read_if_exists(spark, layout.table("_versions"), schema=VERSIONS)
    swapped = [] if versions is None else [tuple(r) for r in versions.groupBy("table_name").agg(F.max("version")).collect()]
    return hashlib.sha256(repr((sorted(loaded), sorted(swapped))).encode()).hexdigest()[:16]


def publish(spark: SparkSession, layout: Layout) -> None:
    """Bring the published marts up to date with the warehouse; nothing changes where they are."""
    with _ONE_AT_A_TIME:
        state = warehouse_state(spark, layout)
        frames = mart_frames(warehouse_of(spark, layout))
        written = read_if_exists(spark, layout.published, schema="state string")
        if written is None or written.where(F.col("state") == state).isEmpty():
            # One row of no mart, so that the folder has columns where all marts are empty.
            named = [spark.range(1).select(F.lit("none").alias("mart")), *[rows.withColumn("mart", F.lit(mart)) for mart, rows in frames.items()]]
            every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
            every.write.mode("overwrite").partitionBy("mart").parquet(layout.marts(state))
            spark.createDataFrame([(state,)], "state string").write.mode("append").parquet(layout.published)
        spark.sql(f"CREATE OR REPLACE VIEW {CURRENT} AS SELECT * FROM parquet.`{layout.marts(state)}`")
        for mart, rows in frames.items():
            spark.sql(f"CREATE OR REPLACE VIEW {DATABASE}.{mart} AS SELECT {', '.join(rows.columns)} FROM {CURRENT} "
                      f"WHERE mart = '{mart}' ORDER BY {ORDER[mart]}")


def renew(spark: SparkSession, layout: Layout) -> None:
    """Publish again after a load, where the marts of this warehouse have been published before."""
    if read_if_exists(spark, layout.published, schema="state string") is not None:
        publish(spark, layout)


def published_values(session: SparkSession) -> DataFrame:
    """The published marts as ``session`` reads them, one row per value: mart, name, measure, value."""
    def values(mart: str) -> DataFrame:
        rows = session.table(f"{DATABASE}.{mart}")
        measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("bigint").alias("value")) for c in rows.columns[1:]]
        return rows.select(F.lit(mart).alias("mart"), F.col(rows.columns[0]).alias("name"), F.inline(F.array(*measures)))

    return reduce(lambda a, b: a.unionByName(b), [values(mart) for mart in MARTS])

"""Warehouse loaders: each table consumes its feed's staging table at its own pace.

A batch's rows replace themselves when it is loaded again (see ``strata.plans.stored``). After a load the
published marts are renewed. Two ways to drive a table, one per warehouse folder:

* batch: ``load_batches`` loads every staging batch the table has not consumed yet, in order;
* stream: ``start_loader`` reads the staging table as a file stream with its own checkpoint
  (a consumer can start late, stop and resume), one micro-batch per trigger.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.published import renew
from strata.plans.specs import TABLES
from strata.plans.stored import append_batch, consumed
from strata.sources.landing import Layout, read_if_exists
from strata.sources.paths import folder_exists

STAGING_SCHEMA = (
    "feed string, doc_id bigint, page bigint, document variant, filename string, "
    "loaded_by string, loaded_at timestamp"
)

TABLES_AT_ONCE = 4


def _batches(df: DataFrame | None) -> set[int]:
    return set() if df is None else {int(r[0]) for r in df.select("batch").distinct().collect()}


def load_batches(spark: SparkSession, layout: Layout, tables: list[str], renew_marts: bool = True) -> list[tuple[str, int]]:
    """Load, for each table in batch order, every staging batch a table has not consumed yet.

    Only batch numbers (one per landing run) reach the driver. Without ``renew_marts`` the caller renews the published marts.
    """
    loaded = consumed(spark, layout)

    def load(table: str) -> list[tuple[str, int]]:
        spec = TABLES[table]
        staging = read_if_exists(spark, layout.staging(spec.feed))
        todo = sorted(_batches(staging) - _batches(loaded.where(F.col("table_name") == table)))
        for batch in todo:
            append_batch(spark, layout, spec, staging.where(F.col("batch") == batch), batch)
        return [(table, batch) for batch in todo]

    # Tables do not depend on each other; side by side, small loads do not leave the cluster idle between their jobs.
    with ThreadPool(TABLES_AT_ONCE) as pool:
        done = [found for loads in pool.map(load, tables) for found in loads]
    if done and renew_marts:
        renew(spark, layout)
    return done


def start_loader(spark: SparkSession, layout: Layout, table: str, available_now: bool = True,
                 interval: str = "5 minutes", max_files_per_trigger: int | None = None,
                 renew_marts: bool = True) -> StreamingQuery:
    """Start the consumer that loads ``table`` from its feed's staging table as a stream.

    Without ``renew_marts`` the caller renews the published marts.
    """
    spec = TABLES[table]
    reader = spark.readStream.schema(STAGING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    source = reader.parquet(layout.staging(spec.feed) + "/*")

    def load(batch: DataFrame, epoch: int) -> None:
        if not batch.isEmpty():
            append_batch(batch.sparkSession, layout, spec, batch, epoch)
            if renew_marts:
                renew(batch.sparkSession, layout)

    writer = source.writeStream.foreachBatch(load).option("checkpointLocation", layout.checkpoint(f"load_{table}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_loaders(spark: SparkSession, layout: Layout, tables: list[str], available_now: bool = True) -> None:
    """Run the stream consumers of ``tables`` side by side until each has caught up (or fail).

    A table whose feed has no staging table yet has nothing to consume and is skipped.
    """
    ready = [t for t in tables if folder_exists(layout.staging(TABLES[t].feed))]
    queries = [start_loader(spark, layout, t, available_now, renew_marts=not available_now) for t in ready]
    errors = []
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as err:  # collected so that every consumer is waited for first
            errors.append(err)
    if available_now:
        renew(spark, layout)
    if errors:
        raise errors[0]


def docs_consumed(spark: SparkSession, layout: Layout, table: str) -> int:
    return int(consumed(spark, layout).where(F.col("table_name") == table).agg(F.sum("docs")).first()[0] or 0)

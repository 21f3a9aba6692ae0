"""End-to-end jobs: land, stage, load and publish; the daily era check; and their query forms.

The job functions take the fetch tables' folder and a work root (a shared folder). The
``(spark, sf_dir)`` query forms run a job into a fresh folder under the session's checkpoint
folder and return what it produced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import documents as D
from strata.plans.documents import landing_inputs
from strata.plans.published import MARTS, publish, published_values, warehouse_of
from strata.plans.quality import era_check_replay
from strata.plans.specs import FEED_ORDER, TABLES
from strata.session import new_work_folder
from strata.sources.landing import INDEX_COLUMNS, VERDICT_COLUMNS, Layout, land_verdicts, landed_index, read_if_exists
from strata.sources.staging import STAGING_COLUMNS, read_staging, stage
from strata.streaming.loaders import load_batches


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def land_feeds(spark: SparkSession, fetch_root: str, layout: Layout, feeds: tuple[str, ...] = FEED_ORDER) -> DataFrame:
    """Land the documents of ``feeds`` not landed yet and quarantine rejected fetches."""
    return land_verdicts(spark, layout, landing_inputs(spark, fetch_root, feeds).select(*VERDICT_COLUMNS))


def table_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Rows per warehouse table, as one small DataFrame."""
    w = warehouse_of(spark, layout)
    return _union([
        w[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in TABLES
    ])


def run_full_load(spark: SparkSession, fetch_root: str, layout: Layout, user: str | None = None,
                  when: str | None = None) -> DataFrame:
    """Land all five feeds, stage the new files, load the twelve tables, then publish the marts.

    Every step only handles what is new: landing skips keys already landed, staging skips
    landing batches already staged and each table loads only staging batches it has not
    consumed, so running the job again on the same input changes nothing. The marts are
    published after all loads have finished, and follow every later load.
    """
    land_feeds(spark, fetch_root, layout)
    stage(spark, layout, FEED_ORDER, user, when)
    load_batches(spark, layout, list(TABLES))
    publish(spark, layout)
    return table_counts(spark, layout)


# -- daily era check ---------------------------------------------------------------------------


def append_check_log(spark: SparkSession, layout: Layout, checks: DataFrame) -> DataFrame:
    """Append one entry per run date not logged yet (the first check of that date); return new entries.

    A date already in the log keeps its first entry; the run still goes ahead.
    """
    per_date = checks.withColumn("run_date", F.to_date("check_time"))
    first = per_date.groupBy("run_date").agg(F.min_by(F.struct(*checks.columns), F.col("check_time")).alias("_c"))
    entries = first.select("run_date", "_c.*")
    logged = read_if_exists(spark, layout.check_log)
    if logged is not None:
        entries = entries.join(logged.select("run_date"), "run_date", "left_anti")
    entries = entries.checkpoint(eager=True)
    entries.write.mode("append").parquet(layout.check_log)
    return entries


def run_era_refresh(spark: SparkSession, fetch_root: str, layout: Layout) -> DataFrame:
    """Replay the era checks into the check log and land era documents when any check finds new ones."""
    checks = era_check_replay(spark, fetch_root)
    append_check_log(spark, layout, checks)
    # Any check counts, also one whose date is already logged: landing skips what has landed.
    if not checks.where(F.col("new_eras") > 0).isEmpty():
        land_feeds(spark, fetch_root, layout, ("era",))
    return checks


# -- query forms -------------------------------------------------------------------------------


def full_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full load into a fresh folder; one row per warehouse table with its row count."""
    layout = Layout(new_work_folder(spark, "full-load"))
    return run_full_load(spark, sf_dir, layout)


def land_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land every feed into a fresh folder; one row per landed document key."""
    layout = Layout(new_work_folder(spark, "land"))
    land_feeds(spark, sf_dir, layout)
    return landed_index(spark, layout).select(*INDEX_COLUMNS)


def stage_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land and stage every feed into a fresh folder; the staged rows with lineage."""
    layout = Layout(new_work_folder(spark, "stage"))
    land_feeds(spark, sf_dir, layout)
    stage(spark, layout, FEED_ORDER)
    staged = _union([s for s in (read_staging(spark, layout, f) for f in FEED_ORDER) if s is not None])
    return staged.select(*[D.document_json(F.col(c)).alias(c) if c == "document" else F.col(c) for c in STAGING_COLUMNS])


def publish_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a fresh warehouse with its marts and count what a SQL read of each returns."""
    layout = Layout(new_work_folder(spark, "views"))
    run_full_load(spark, sf_dir, layout)
    return _union([
        spark.sql(f"SELECT '{v}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM {v}") for v in MARTS
    ])


def share_marts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a fresh warehouse with its marts and return what another session reads."""
    layout = Layout(new_work_folder(spark, "shared"))
    run_full_load(spark, sf_dir, layout)
    return published_values(spark.newSession())


def refresh_eras(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily era check replayed over the era listings: one row per check, logged and acted on."""
    layout = Layout(new_work_folder(spark, "refresh"))
    return run_era_refresh(spark, sf_dir, layout)

"""The history of every document: each version with the period in which it held.

Consecutive fetches with equal content form a version. The history is worked out from all valid fetches, so the
order in which they arrived does not matter: a late fetch changes the periods that it falls into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import documents as D
from strata.plans.documents import LANDED_KEY, valid_documents
from strata.session import new_work_folder
from strata.sources.tables import DOCUMENT_FILES

HISTORY_COLUMNS = [*LANDED_KEY, "version", "valid_from", "valid_to", "fetch_id", "fetches"]


def merge_runs(runs: DataFrame, by: list[str]) -> DataFrame:
    """Join neighbouring rows with equal ``digest`` within ``by``, in the order of ``first``: version, first, digest, fetches.

    ``first`` is the time and id of a row's first fetch. Versions count from 1.
    """
    line = Window.partitionBy(*by).orderBy("first")
    begins = F.when(F.lag("digest").over(line).eqNullSafe(F.col("digest")), 0).otherwise(1)
    marked = runs.withColumn("_begins", begins).withColumn("version", F.sum("_begins").over(line))
    return marked.groupBy(*by, "version").agg(F.min("first").alias("first"), F.min("digest").alias("digest"), F.sum("fetches").alias("fetches"))


def versions(fetches: DataFrame) -> DataFrame:
    """``HISTORY_COLUMNS`` of valid fetches given as feed, doc_id, page, fetch_id, fetched_at and a ``digest`` of their content.

    Repeated fetches count once. Fetches are first joined within each month, so a document that is fetched
    all the time is not sorted in one task: only its changes meet there.
    """
    once = fetches.dropDuplicates([*LANDED_KEY, "fetch_id"]).select(
        *LANDED_KEY, F.struct("fetched_at", "fetch_id").alias("first"), "digest", F.lit(1).cast("bigint").alias("fetches"))
    monthly = merge_runs(once.withColumn("_month", F.trunc("first.fetched_at", "month")), [*LANDED_KEY, "_month"])
    following = F.lead("first.fetched_at").over(Window.partitionBy(*LANDED_KEY).orderBy("version"))
    return merge_runs(monthly.drop("version", "_month"), LANDED_KEY).select(
        *LANDED_KEY, "version", F.col("first.fetched_at").alias("valid_from"), following.alias("valid_to"),
        F.col("first.fetch_id").alias("fetch_id"), "fetches")


def write_history(spark: SparkSession, fetch_root: str, folder: str) -> DataFrame:
    """Write the history of all documents to ``folder``, which must be new: ``HISTORY_COLUMNS`` and the pruned ``document``.

    The rows depend on the fetches alone, so another run writes the same ones.
    """
    valid_documents(spark, fetch_root, rotate=False).select(
        *LANDED_KEY, "fetch_id", "fetched_at", F.sha2(D.canonical_json(F.col("document")), 256).alias("digest"), "document",
    ).write.options(**DOCUMENT_FILES).parquet(f"{folder}/fetches")
    fetches = spark.read.parquet(f"{folder}/fetches")
    contents = fetches.select(*LANDED_KEY, "fetch_id", "document")
    # Copies of a fetch record would repeat a version, so one of them is kept after the join has left few.
    history = versions(fetches.drop("document")).join(contents, [*LANDED_KEY, "fetch_id"]).dropDuplicates([*LANDED_KEY, "version"])
    history.select(*HISTORY_COLUMNS, "document").write.options(**DOCUMENT_FILES).parquet(f"{folder}/history")
    return spark.read.parquet(f"{folder}/history")


def as_of(history: DataFrame, moment: str) -> DataFrame:
    """The version of each document that held at ``moment``; documents not fetched by then are absent."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def document_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of every document with its period; the contents stand in a history table in a fresh folder."""
    return write_history(spark, sf_dir, new_work_folder(spark, "history")).select(*HISTORY_COLUMNS)

"""The daily era refresh with its fetch: ask for the listed eras whenever a check finds new ones.

A check compares how many eras the source advertises with how many have landed. What one check lands
decides whether the next one finds anything, so checks are taken in order. Those that find nothing are
only logged, all up to the next one that does in one step; that one requests its listed URLs, and the
answers land. A stopped run goes on with the first check that is not logged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.documents import landing_verdicts
from strata.plans.quality import check_message, parsed_listings
from strata.sources.fetcher import fetch_documents
from strata.sources.landing import VERDICT_COLUMNS, Layout, land_verdicts, landed_index, read_if_exists

OUTCOMES = "fetch_id bigint, check_time timestamp, advertised bigint, landed bigint, new_eras bigint, message string"
# Given distinct URLs, the answers: url and body, one row per document, none or a NULL body where a request fails.
Source = Callable[[DataFrame], DataFrame]


def over_http(parallelism: int = 2, pause: float = 0.2) -> Source:
    """A source that requests every URL, at most ``parallelism`` at once, with a ``pause`` in seconds after each."""
    def answers(urls: DataFrame) -> DataFrame:
        got = fetch_documents(urls, parallelism=parallelism, pause=pause)
        return got.select("url", F.when(F.col("status") == 200, F.col("body")).alias("body"))

    return answers


def checks_of(listings: DataFrame) -> DataFrame:
    """The era checks among the listings: fetch_id, check_time, advertised and the listed urls.

    A fetch that is stored twice is one check; a listing without a whole number of eras is none.
    """
    eras = parsed_listings(listings.where(F.col("feed") == "era")).where(F.col("count").isNotNull() & F.col("count_is_integer"))
    return eras.dropDuplicates(["fetch_id"]).select(
        "fetch_id", F.col("fetched_at").alias("check_time"), F.col("count").alias("advertised"), F.col("results.url").alias("urls"))


def landed_eras(spark: SparkSession, layout: Layout) -> int:
    """How many eras have landed; the pages of one count once."""
    landed = landed_index(spark, layout)
    return 0 if landed is None else landed.where(F.col("feed") == "era").select("doc_id").distinct().count()


def run_era_checks(spark: SparkSession, layout: Layout, checks: DataFrame, source: Source | None = None) -> DataFrame:
    """Log every check that is not logged yet, and land the missing eras whenever one finds new ones.

    Returns the landed eras: doc_id, page, name, and the check_id and check_time of the check that landed each.
    """
    source = source or over_http()
    logged = read_if_exists(spark, layout.era_checks, schema=OUTCOMES)
    left = checks if logged is None else checks.join(logged.select("fetch_id"), "fetch_id", "left_anti")
    left = left.checkpoint(eager=True)  # one small row per check; the log grows while they are worked off
    at = F.struct("check_time", "fetch_id")
    while True:
        landed = landed_eras(spark, layout)
        due = left.where(F.col("advertised") > landed).orderBy(at).select("fetch_id", "check_time").first()
        turn = None if due is None else F.struct(F.lit(due["check_time"]).alias("check_time"), F.lit(due["fetch_id"]).alias("fetch_id"))
        if due is not None:
            land_listed(spark, layout, left.where(F.col("fetch_id") == due["fetch_id"]), source)
        done = left if turn is None else left.where(at <= turn)
        log_checks(done, landed, layout)
        if turn is None:
            break
        left = left.where(at > turn)
    eras = landed_index(spark, layout)
    if eras is None:
        return spark.createDataFrame([], "doc_id bigint, page bigint, name string, check_id bigint, check_time timestamp")
    return eras.where(F.col("feed") == "era").select(
        "doc_id", "page", "name", F.col("fetch_id").alias("check_id"), F.col("fetched_at").alias("check_time"))


def land_listed(spark: SparkSession, layout: Layout, check: DataFrame, source: Source) -> None:
    """Request the URLs that ``check`` lists and land the eras among the answers that have not landed.

    An answer is recorded under the id and time of the check that asked for it.
    """
    urls = check.select(F.explode("urls").alias("url")).where(F.col("url").isNotNull()).distinct()
    asked_by = check.select("fetch_id", F.col("check_time").alias("fetched_at")).first()
    answers = source(urls).select(
        F.lit(asked_by["fetch_id"]).cast("bigint").alias("fetch_id"), "url", F.lit(asked_by["fetched_at"]).alias("fetched_at"), "body")
    verdicts = landing_verdicts({"era": answers}).where(F.col("reason").isNull())
    land_verdicts(spark, layout, verdicts.select(*VERDICT_COLUMNS))


def log_checks(checks: DataFrame, landed: int, layout: Layout) -> None:
    """Append what ``checks`` found while ``landed`` eras had landed."""
    found = checks.select("fetch_id", "check_time", "advertised", F.lit(landed).cast("bigint").alias("landed"),
                          F.greatest(F.col("advertised") - landed, F.lit(0)).cast("bigint").alias("new_eras"))
    found.withColumn("message", check_message(F.col("new_eras"))).coalesce(1).write.mode("append").parquet(layout.era_checks)

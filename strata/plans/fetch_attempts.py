"""A fetch run that survives failures: failed URLs are requested again, and a stopped run goes on.

Every attempt is recorded with what came back. The record is also the run's state: a URL is due while none of
its attempts succeeded and it has attempts left. Due URLs are requested in portions, and a portion counts once
all of it is recorded, so a stop costs at most the portion under way, which is then requested again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.validation import NO_BODY, UNPARSEABLE
from strata.plans.documents import classified_fetches
from strata.plans.specs import FEEDS
from strata.sources.fetcher import fetch_documents
from strata.sources.landing import Layout, read_if_exists

ATTEMPTS = "feed string, url string, attempt bigint, answer_id bigint, body string, failure string, portion int"
MAX_ATTEMPTS = 3
# Given due requests (feed, url, attempt), what came back: the same columns with answer_id and body. Requests may be missing.
Source = Callable[[DataFrame], DataFrame]


def with_bodies(due: DataFrame, answers: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join requests with their answers without sorting the answers.

    A sort would hold many whole bodies in a task's memory. So the short requests are looked up, and each body only passes by.
    """
    return due.hint("shuffle_hash").join(answers, on, how)


def over_http(parallelism: int = 2, pause: float = 0.2) -> Source:
    """A source that requests every URL, at most ``parallelism`` at once, with a ``pause`` in seconds after each."""
    def answers(due: DataFrame) -> DataFrame:
        got = fetch_documents(due.select("url").distinct(), parallelism=parallelism, pause=pause).where(F.col("status") == 200)
        return with_bodies(due, got.select("url", "body"), ["url"]).withColumn("answer_id", F.xxhash64("feed", "url", "attempt"))

    return answers


def recorded(spark: SparkSession, layout: Layout) -> DataFrame:
    """Every attempt made so far; ``failure`` is NULL where it succeeded."""
    log = read_if_exists(spark, layout.fetch_attempts, schema=ATTEMPTS)
    return spark.createDataFrame([], ATTEMPTS) if log is None else log


def summary(attempts: DataFrame) -> DataFrame:
    """Per URL the attempts made and the id of the answer; URLs that were given up have none."""
    answered = F.max(F.when(F.col("failure").isNull(), F.col("answer_id"))).alias("answer_id")
    return attempts.groupBy("feed", "url").agg(F.count(F.lit(1)).alias("attempts"), answered)


def judged(answers: DataFrame) -> DataFrame:
    """``answers`` with ``failure``: why there is no document, or NULL where there is one, valid or not."""
    each = [classified_fetches(answers.where(F.col("feed") == name), spec) for name, spec in FEEDS.items()]
    failure = F.when(F.col("reason").isin(NO_BODY, UNPARSEABLE), F.col("reason")).alias("failure")
    return reduce(lambda a, b: a.unionByName(b), [df.select("feed", "url", "attempt", "answer_id", "body", failure) for df in each])


def run_attempts(spark: SparkSession, layout: Layout, urls: DataFrame, source: Source | None = None, portions: int = 1,
                 max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Request ``urls`` (feed, url) until each has an answer or ``max_attempts`` failures; returns the ``summary``.

    Each round of attempts is split into ``portions``. Call it again after a stop: answered URLs are not requested again, and a
    finished run requests nothing. Repeated URLs are one.
    """
    source, urls = source or over_http(), urls.select("feed", "url").distinct()
    for attempt in range(1, max_attempts + 1):
        for portion in range(portions):
            log = recorded(spark, layout)
            done, last = summary(log), log.agg(F.max("portion")).first()[0] or 0
            left = urls.where(F.pmod(F.xxhash64("feed", "url"), F.lit(portions)) == portion).join(done, ["feed", "url"], "left")
            due = left.where(F.col("answer_id").isNull() & (F.coalesce("attempts", F.lit(0)) == attempt - 1)).select(
                "feed", "url", F.lit(attempt).cast("bigint").alias("attempt"))
            if due.isEmpty():
                continue
            found = source(due).select("feed", "url", "attempt", "answer_id", "body")
            answers = with_bodies(due, found, ["feed", "url", "attempt"], "left")
            judged(answers).write.mode("overwrite").parquet(f"{layout.fetch_attempts}/portion={last + 1}")
    return summary(recorded(spark, layout))

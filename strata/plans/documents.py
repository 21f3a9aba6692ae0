"""Document-level plans over the raw fetch tables: validate, prune, rotate, pick the landed fetch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import documents as D
from strata.operators.first_wins import first_per_key
from strata.operators.validation import NULL_VALUE, classify, judged_documents, prepared_documents
from strata.plans.specs import FEED_ORDER, FEEDS, FeedSpec
from strata.sources.tables import read_fetches

LANDED_KEY = ["feed", "doc_id", "page"]
LANDED_COLUMNS = ["feed", "doc_id", "page", "name", "fetch_id", "fetched_at"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def classified_fetches(fetches: DataFrame, spec: FeedSpec) -> DataFrame:
    """Fetch records of one feed with ``feed``, the parsed ``doc`` and a rejection ``reason``."""
    return classify(fetches, spec.keep, spec.not_null).withColumn("feed", F.lit(spec.name))


def feed_fetches(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return classified_fetches(read_fetches(spark, root, FEEDS[feed].table), FEEDS[feed])


def rejected_fetches(spark: SparkSession, root: str, feeds: tuple[str, ...] = FEED_ORDER) -> DataFrame:
    """Every fetch record that cannot land, once per fetch_id, with its first failing reason."""
    frames = [
        feed_fetches(spark, root, f).where(F.col("reason").isNotNull()).select("fetch_id", "feed", "url", "reason")
        for f in feeds
    ]
    return _union(frames).dropDuplicates(["fetch_id"])


def prepared(fetches: DataFrame, spec: FeedSpec) -> DataFrame:
    """Valid fetches of one feed with key columns and the ``document`` after the feed's chain."""
    return prepared_documents(classified_fetches(fetches, spec), spec.keep, spec.optional, spec.transforms)


def valid_documents(spark: SparkSession, root: str, feeds: tuple[str, ...] = FEED_ORDER,
                    rotate: bool = True, keys: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """All valid fetches: feed, fetch_id, url, fetched_at, doc_id, page, name, document.

    With ``rotate`` false the documents are only pruned (the feeds' transforms are skipped).
    ``keys`` names per feed the only top-level keys that a document still holds.
    """
    frames = []
    for f in feeds:
        spec = FEEDS[f] if rotate else FEEDS[f].without_transforms()
        docs = prepared(read_fetches(spark, root, spec.table), spec)
        if keys is not None:
            docs = docs.withColumn("document", D.keep_keys(F.col("document"), (), keys[f]))
        frames.append(docs)
    return _union(frames)


LANDED_CARRY = ["fetch_id", "url", "fetched_at", "name", "document"]


def landed_documents(spark: SparkSession, root: str, feeds: tuple[str, ...] = FEED_ORDER,
                     carry: list[str] | None = None, keys: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """The document each key lands with: per (feed, id, page) the valid fetch with the smallest fetch_id.

    Columns: feed, doc_id, page and ``carry`` (by default fetch_id, url, fetched_at, name and the
    pruned, history-rotated document). Fewer columns, or fewer document ``keys``, shrink the shuffle.
    """
    docs = valid_documents(spark, root, feeds, keys=keys)
    return first_per_key(docs, LANDED_KEY, "fetch_id", carry or LANDED_CARRY)


def landing_verdicts(fetches_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Per landing key its winning valid fetch, and per rejected fetch_id its reason, in one pass.

    Each fetch is parsed once and judged; one aggregate then keeps, for valid fetches, the one
    with the smallest fetch_id per (feed, id, page) and, for rejected ones, one row per fetch_id
    (copies of a fetch record collapse). Columns: feed, doc_id, page, fetch_id, url, fetched_at,
    name, document, reason (NULL for the winners).
    """
    judged = _union([
        judged_documents(classified_fetches(df, FEEDS[f]), FEEDS[f].keep, FEEDS[f].optional, FEEDS[f].transforms)
        for f, df in fetches_by_feed.items()
    ])
    valid = F.col("reason").isNull()
    key = [
        F.col("feed"), valid.alias("_valid"),
        F.when(valid, F.col("doc_id")).otherwise(F.col("fetch_id")).alias("_key"),
        F.when(valid, F.col("page")).otherwise(F.lit(-1).cast("bigint")).alias("_page"),
    ]
    carry = ["fetch_id", "doc_id", "page", "url", "fetched_at", "name", "document", "reason"]
    winner = F.min_by(F.struct(*[F.col(c) for c in carry]), F.col("fetch_id")).alias("_w")
    return judged.groupBy(*key).agg(winner).select("feed", *[F.col("_w")[c].alias(c) for c in carry])


def landing_inputs(spark: SparkSession, root: str, feeds: tuple[str, ...] = FEED_ORDER) -> DataFrame:
    """``landing_verdicts`` over the fetch tables under ``root``."""
    return landing_verdicts({f: read_fetches(spark, root, FEEDS[f].table) for f in feeds})


# -- queries over the fetch tables ------------------------------------------------------------


def validate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine report: every fetch record that cannot be landed, with the first reason it fails.

    Reasons, checked in order: no_body, unparseable (not one JSON object), missing_key (a kept
    key is absent; a JSON null counts as present), null_value (id or name null, or an entity's
    history null).
    """
    return rejected_fetches(spark, sf_dir)


def keep_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every fetch whose body is a JSON object holding all kept keys, pruned to them, as JSON.

    Subtrees are kept intact and nothing is rotated. A kept key holding JSON null counts as
    present, so fetches that landing rejects for a null id or name are pruned here too.
    """
    frames = []
    for f in FEED_ORDER:
        spec = FEEDS[f]
        fetches = feed_fetches(spark, sf_dir, f)
        holding = fetches.where(F.col("reason").isNull() | (F.col("reason") == NULL_VALUE))
        frames.append(holding.select("fetch_id", "feed", D.keep_keys(F.col("doc"), spec.keep, spec.optional).alias("document")))
    pruned = _union(frames)
    return pruned.select("fetch_id", "feed", D.document_json(F.col("document")).alias("document")).dropDuplicates(["fetch_id"])


_HISTORY_TYPE = "array<struct<era:struct<name:string>,categories:array<struct<category:struct<name:string>>>>>"
_CATEGORIES_TYPE = "array<struct<category:struct<name:string>>>"


def rotated_categories(document: str = "document") -> list:
    """``original`` category names and ``history`` (era, category names) of a rotated document."""
    doc = F.col(document)
    original = F.transform(D.path_as(doc, "$.categories", _CATEGORIES_TYPE), lambda c: c["category"]["name"])
    history = F.transform(
        D.path_as(doc, "$.past_categories", _HISTORY_TYPE),
        lambda e: F.struct(
            e["era"]["name"].alias("era"),
            F.transform(e["categories"], lambda c: c["category"]["name"]).alias("categories"),
        ),
    )
    return [original.alias("original"), history.alias("history")]


def rotate_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Original categories and held-after history of every valid entity fetch.

    The history stored with an entity lists, per era, the categories held up to that era; after
    rotation the current list is the original one and each era carries the categories held
    after it.
    """
    docs = valid_documents(spark, sf_dir, feeds=("entity",))
    return docs.select("fetch_id", *rotated_categories()).dropDuplicates(["fetch_id"])

"""Reports that check the feeds against each other: listings, coverage, drift and broken references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import documents as D
from strata.functions import urls as U
from strata.operators.validation import parse_once
from strata.plans.documents import landed_documents, valid_documents
from strata.plans.marts import computed_warehouse
from strata.plans.specs import FEED_ORDER, FEEDS, LISTINGS_TABLE
from strata.sources.tables import read_fetches

_RESULTS_TYPE = "array<struct<name:string,url:string>>"
# Variant type names of whole numbers.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Outcome messages of the daily era check, as the check log records them.
NO_NEW_ERAS_MESSAGE = "No new generations!"
NEW_ERAS_MESSAGE = "New generations available, %d will be downloaded"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# -- listings ----------------------------------------------------------------------------------


def parsed_listings(listings: DataFrame) -> DataFrame:
    """Listing fetches whose body is one JSON object: feed, fetch_id, fetched_at, count, results."""
    return (
        parse_once(listings, "body", "_doc")
        .where(F.col("_doc").isNotNull() & D.is_json_object_text(F.col("body")))
        .select(
            "feed", "fetch_id", "fetched_at",
            D.path_try_as(F.col("_doc"), "$.count", "bigint").alias("count"),
            F.schema_of_variant(D.key_value(F.col("_doc"), "count")).isin(*_INTEGER_TYPES).alias("count_is_integer"),
            D.path_try_as(F.col("_doc"), "$.results", _RESULTS_TYPE).alias("results"),
        )
    )


def listed_resources(listings: DataFrame) -> DataFrame:
    """One row per listed element of every parseable listing: feed, url, name, fetch_id, fetched_at, count."""
    return parsed_listings(listings).select(
        "feed", "fetch_id", "fetched_at", "count", F.explode("results").alias("_r")
    ).select("feed", F.col("_r.url").alias("url"), F.col("_r.name").alias("name"), "fetch_id", "fetched_at", "count")


def manifest(listings: DataFrame) -> DataFrame:
    """The fetch manifest: one row per distinct (feed, url) listed by any page of any fetch.

    ``name`` is the smallest name seen for the URL and ``advertised`` the collection size of the
    latest fetch (by fetched_at, then fetch_id) that listed it. A URL listed by every daily
    fetch is collapsed map-side by the partial aggregate before the shuffle.
    """
    latest = F.struct(F.col("fetched_at"), F.col("fetch_id"))
    return listed_resources(listings).groupBy("feed", "url").agg(
        F.min("name").alias("name"), F.max_by("count", latest).alias("advertised")
    )


def listing_to_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per listed resource URL with its name and advertised collection size."""
    return manifest(read_fetches(spark, sf_dir, LISTINGS_TABLE, ("feed", "fetch_id", "fetched_at", "body")))


def count_drift_report(listings: DataFrame, landed: DataFrame) -> DataFrame:
    """Per feed: distinct ids the listings name, distinct ids landed, and how many are new."""
    listed = (
        listed_resources(listings).select("feed", U.trailing_id(F.col("url")).alias("id"))
        .where(F.col("id").isNotNull())
        .groupBy("feed").agg(F.count_distinct("id").alias("listed"))
    )
    have = landed.groupBy("feed").agg(F.count_distinct("doc_id").alias("landed"))
    joined = listed.join(have, "feed", "full_outer").select(
        "feed",
        F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
        F.coalesce("landed", F.lit(0)).cast("bigint").alias("landed"),
    )
    new_docs = F.greatest(F.col("listed") - F.col("landed"), F.lit(0)).cast("bigint")
    return joined.withColumn("new_docs", new_docs).withColumn("has_new", F.col("new_docs") > 0)


def count_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per feed, listed against landed document counts: is a fetch run due?

    Every feed with listings or fetch records gets a row, even with nothing listed or landed.
    """
    listings = read_fetches(spark, sf_dir, LISTINGS_TABLE, ("feed", "fetch_id", "fetched_at", "body"))
    report = count_drift_report(listings, landed_documents(spark, sf_dir, carry=["fetch_id"]))
    fetched = [read_fetches(spark, sf_dir, FEEDS[f].table, ("fetch_id",)).limit(1).select(F.lit(f).alias("feed"))
               for f in FEED_ORDER]
    seen = _union([listings.select("feed"), *fetched]).where(F.col("feed").isNotNull()).distinct()
    return seen.join(report, "feed", "left").select(
        "feed", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("listed", "landed", "new_docs")],
        F.coalesce("has_new", F.lit(False)).alias("has_new"))


def coverage(listings: DataFrame, fetched: DataFrame, landed: DataFrame) -> DataFrame:
    """Per (feed, document URL): listed, fetched, landed flags.

    The three sources are tagged and unioned, then one aggregate per URL ORs the flags: a single
    shuffle instead of two full outer joins.
    """
    listed = listed_resources(listings).select("feed", "url", F.lit(True).alias("l"), F.lit(False).alias("f"), F.lit(False).alias("d"))
    got = fetched.select("feed", U.document_url(F.col("url")).alias("url"), F.lit(False).alias("l"), F.lit(True).alias("f"), F.lit(False).alias("d"))
    put = landed.select("feed", U.document_url(F.col("url")).alias("url"), F.lit(False).alias("l"), F.lit(False).alias("f"), F.lit(True).alias("d"))
    return listed.unionByName(got).unionByName(put).groupBy("feed", "url").agg(
        F.bool_or("l").alias("listed"), F.bool_or("f").alias("fetched"), F.bool_or("d").alias("landed")
    )


def manifest_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each listed or fetched document URL was listed, fetched and landed."""
    listings = read_fetches(spark, sf_dir, LISTINGS_TABLE, ("feed", "fetch_id", "fetched_at", "body"))
    fetched = _union([
        read_fetches(spark, sf_dir, FEEDS[f].table, ("url",)).withColumn("feed", F.lit(f)) for f in FEED_ORDER
    ])
    return coverage(listings, fetched, landed_documents(spark, sf_dir, carry=["fetch_id", "url"]))


# -- references between feeds ------------------------------------------------------------------


def unmatched_names(source: DataFrame, column: str, targets: DataFrame, label: str) -> DataFrame:
    """Non-NULL names of ``source.column`` that match no ``targets.name`` exactly, with their row counts.

    The source is counted per name first (partial aggregate), so a name referenced by most rows
    costs one row per task; the anti join then sees one row per distinct name.
    """
    counted = source.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("name")).agg(
        F.count(F.lit(1)).cast("bigint").alias("refs")
    )
    known = targets.select("name").distinct()
    return counted.join(known, "name", "left_anti").select(F.lit(label).alias("source"), "name", "refs")


def dangling_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Names referenced by link tables that match no loaded document name (case, padding, Unicode form)."""
    w = computed_warehouse(spark, sf_dir, [
        "entities", "categories", "eras", "category_members", "skill_members", "family_members",
        "era_families", "initial_categories", "category_history",
    ])
    families = landed_documents(spark, sf_dir, ("family",), carry=["fetch_id", "name"]).select("name")
    checks = [
        (w["category_members"], "entity", w["entities"], "category_members.entity"),
        (w["skill_members"], "entity", w["entities"], "skill_members.entity"),
        (w["family_members"], "entity", w["entities"], "family_members.entity"),
        (w["era_families"], "family", families, "era_families.family"),
        (w["initial_categories"], "category", w["categories"], "initial_categories.category"),
        (w["category_history"], "category", w["categories"], "category_history.category"),
        (w["category_history"], "era_name", w["eras"], "category_history.era_name"),
    ]
    return _union([unmatched_names(s, c, t, label) for s, c, t, label in checks])


_CATEGORIES_TYPE = "array<struct<category:struct<name:string>>>"


def current_categories(document: str = "document") -> F.Column:
    """Current category names of a landed (rotated) entity document: the last history entry's list
    when there is history, else the document's list."""
    doc = F.col(document)
    hist = F.variant_get(doc, "$.past_categories", "array<variant>")
    current = F.when(
        F.size(hist) > 0, F.variant_get(F.element_at(hist, -1), "$.categories", _CATEGORIES_TYPE)
    ).otherwise(F.variant_get(doc, "$.categories", _CATEGORIES_TYPE))
    return F.transform(current, lambda c: c["category"]["name"])


def membership_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(category, entity) pairs on which category pages and entity documents disagree."""
    w = computed_warehouse(spark, sf_dir, ["category_members"])
    pages = w["category_members"].where(F.col("entity").isNotNull()).select(
        "category", "entity", F.lit(1).alias("_a"), F.lit(0).alias("_b"))
    held = landed_documents(spark, sf_dir, ("entity",), carry=["fetch_id", "name", "document"],
                            keys={"entity": ("categories", "past_categories")})
    entities = held.select(
        F.explode(current_categories()).alias("category"), F.col("name").alias("entity")
    ).where(F.col("category").isNotNull() & F.col("entity").isNotNull()).select(
        "category", "entity", F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    sides = pages.unionByName(entities).groupBy("category", "entity").agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"))
    return sides.where(F.col("_a") != F.col("_b")).select(
        "category", "entity", F.when(F.col("_a") == 1, "category_only").otherwise("entity_only").alias("side")
    )


def refetch_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents whose pruned content changed between valid fetches.

    Contents are compared as JSON values through a SHA-256 digest of their canonical text
    (keys sorted, numbers spelt alike), so only 32 bytes per fetch are shuffled.
    """
    docs = valid_documents(spark, sf_dir, rotate=False).select(
        "feed", "doc_id", "page", "fetch_id", F.sha2(D.canonical_json(F.col("document")), 256).alias("_digest")
    )
    per_doc = docs.groupBy("feed", "doc_id", "page").agg(
        F.count_distinct("_digest").cast("bigint").alias("versions"),
        F.min("fetch_id").alias("first_fetch_id"),
        F.max("fetch_id").alias("last_fetch_id"),
    )
    return per_doc.where(F.col("versions") >= 2)


def skill_reach(members: DataFrame) -> DataFrame:
    """Approximate distinct entities per skill.

    One theta sketch of bounded size per skill. It keeps up to 2^14 names, so smaller counts are
    exact; beyond that its standard error is below 1%.
    """
    sketches = members.groupBy("skill").agg(F.theta_sketch_agg("entity", 14).alias("_sketch"))
    return sketches.select("skill", F.theta_sketch_estimate("_sketch").cast("double").alias("learners"))


def skill_reach_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate number of distinct learners per skill."""
    return skill_reach(computed_warehouse(spark, sf_dir, ["skill_members"])["skill_members"])


# -- daily era check ---------------------------------------------------------------------------


def era_checks(listings: DataFrame, era_fetches: DataFrame) -> DataFrame:
    """Replay of the daily era check, one row per parseable era listing fetch.

    ``landed`` counts era ids with a valid fetch strictly before the check. Each era id only
    matters through its first valid fetch time, so the checks and those first times are merged
    into one time line and a running count is taken over it; the line holds one row per check
    and one per era id.
    """
    checks = (
        parsed_listings(listings.where(F.col("feed") == "era"))
        .where(F.col("count").isNotNull() & F.col("count_is_integer"))
        .dropDuplicates(["fetch_id"])
        .select("fetch_id", F.col("fetched_at").alias("check_time"), F.col("count").alias("advertised"))
    )
    first_seen = era_fetches.groupBy("doc_id").agg(F.min("fetched_at").alias("t"))
    line = first_seen.select(F.col("t"), F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("fetch_id"),
                             F.lit(None).cast("bigint").alias("advertised")).unionByName(
        checks.select(F.col("check_time").alias("t"), F.lit(0).alias("_kind"), "fetch_id", "advertised"))
    # At equal times a check sorts before an era's first fetch: "strictly before" excludes it.
    w = Window.orderBy("t", "_kind", "fetch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = line.withColumn("landed", F.sum("_kind").over(w)).where(F.col("_kind") == 0)
    new_eras = F.greatest(F.col("advertised") - F.col("landed"), F.lit(0)).cast("bigint")
    return counted.select(
        "fetch_id", F.col("t").alias("check_time"), "advertised", F.col("landed").cast("bigint").alias("landed"),
    ).withColumn("new_eras", new_eras).withColumn("message", check_message(F.col("new_eras")))


def check_message(new_eras: F.Column) -> F.Column:
    """The log line of one check."""
    return F.when(new_eras == 0, F.lit(NO_NEW_ERAS_MESSAGE)).otherwise(
        F.format_string(NEW_ERAS_MESSAGE, new_eras)
    )


def era_check_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    listings = read_fetches(spark, sf_dir, LISTINGS_TABLE, ("feed", "fetch_id", "fetched_at", "body"))
    era_valid = valid_documents(spark, sf_dir, ("era",)).select("doc_id", "fetched_at")
    return era_checks(listings, era_valid)


# -- coverage gaps and stat drift --------------------------------------------------------------


def orphans(families: DataFrame, entities: DataFrame, era_families: DataFrame, family_members: DataFrame) -> DataFrame:
    """Landed families that no era lists and landed entities that no family lists.

    Such documents can never have a debut era, so they drop out of the category-by-era mart.
    Names are compared exactly. Both checks are anti joins against the distinct listed names.
    """
    listed_families = era_families.where(F.col("family").isNotNull()).select(F.col("family").alias("name")).distinct()
    listed_entities = family_members.where(F.col("entity").isNotNull()).select(F.col("entity").alias("name")).distinct()
    lonely_families = families.join(listed_families, "name", "left_anti").withColumn("reason", F.lit("family_without_era"))
    lonely_entities = entities.join(listed_entities, "name", "left_anti").withColumn("reason", F.lit("entity_without_family"))
    return lonely_families.unionByName(lonely_entities).select("feed", "doc_id", "name", "fetch_id", "reason")


def orphan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Families no era lists and entities no family lists, with their landed fetch."""
    landed = landed_documents(spark, sf_dir, ("entity", "family"), carry=["fetch_id", "name"])
    w = computed_warehouse(spark, sf_dir, ["era_families", "family_members"])
    return orphans(
        landed.where(F.col("feed") == "family").where(F.col("page") == 0),
        landed.where(F.col("feed") == "entity"),
        w["era_families"],
        w["family_members"],
    )


def stat_profile(stats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per stat name: value count, NULL count, min, max, mean and approximate quartiles.

    One aggregate with map-side partial steps; the quartiles come from Spark's mergeable
    quantile sketch (``percentile_approx``), so a stat carried by every entity needs no sort.
    """
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return stats.groupBy("stat").agg(
        F.count("value").cast("bigint").alias("values"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("nulls"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        quartiles.alias("_q"),
    ).select("stat", "values", "nulls", "min_value", "max_value", "mean_value",
             F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def stat_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distribution of each stat over the landed entity documents."""
    return stat_profile(computed_warehouse(spark, sf_dir, ["entity_stats"])["entity_stats"])

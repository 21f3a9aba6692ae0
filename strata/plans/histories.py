"""What the entities' category histories say: who changed category in an era, and who held one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.documents import landed_documents, rotated_categories
from strata.plans.marts import computed_warehouse, debuts_of, era_successor_table

_NONE = "array<string>"
_AFTER_ALL = (1 << 63) - 1


def _names(categories: Column) -> Column:
    return F.coalesce(categories, F.array().cast(_NONE))


def held_lists(entities: DataFrame) -> DataFrame:
    """doc_id, page, entity, current and steps (i, era_name, before, after) of rotated entity documents.

    ``before`` are the categories held up to the era that the history entry names, ``after`` those
    held from then on; ``current`` are those held now.
    """
    known = entities.select("doc_id", "page", F.col("name").alias("entity"), *rotated_categories())
    steps = F.transform("history", lambda entry, i: F.struct(
        i.alias("i"), entry["era"].alias("era_name"),
        _names(F.when(i == 0, F.col("original")).otherwise(F.get(F.col("history"), i - 1)["categories"])).alias("before"),
        _names(entry["categories"]).alias("after")))
    current = F.when(F.size("history") > 0, F.element_at("history", -1)["categories"]).otherwise(F.col("original"))
    return known.select("doc_id", "page", "entity", _names(current).alias("current"), steps.alias("steps"))


def _held(spark: SparkSession, sf_dir: str) -> DataFrame:
    return held_lists(landed_documents(spark, sf_dir, ("entity",), carry=["fetch_id", "name", "document"],
                                       keys={"entity": ("categories", "past_categories")}))


def churn(held: DataFrame, eras: DataFrame) -> DataFrame:
    """era_id, category, joined and departed: distinct entities that changed category in an era.

    A change counts in the era after the one that its history entry names.
    """
    steps = held.select("entity", F.explode("steps").alias("s")).select("entity", "s.*")
    moves = steps.select("entity", "era_name", F.explode(F.concat(
        F.transform(F.array_except("after", "before"), lambda c: F.struct(c.alias("category"), F.lit(True).alias("joins"))),
        F.transform(F.array_except("before", "after"), lambda c: F.struct(c.alias("category"), F.lit(False).alias("joins"))))).alias("m"))
    following = (
        eras.select(F.col("id").alias("era_id"), F.col("name").alias("era_name")).join(era_successor_table(eras), "era_id")
        .where(F.col("next_era_id").isNotNull()).select("era_name", F.col("next_era_id").alias("era_id")).distinct())
    return (
        moves.where(F.col("m.category").isNotNull()).join(following, "era_name")
        .select("era_id", "m.category", "m.joins", "entity").distinct()
        .groupBy("era_id", "category")
        .agg(F.count_if("joins").cast("bigint").alias("joined"), F.count_if(~F.col("joins")).cast("bigint").alias("departed")))


def population(held: DataFrame, eras: DataFrame, debuts: DataFrame) -> DataFrame:
    """era_id, category and entities: how many distinct entities hold a category in each era.

    Sorted by era, each history entry holds from after the entry before it up to its own era, and
    the current list from then on. An entity counts from its debut era.
    """
    named = eras.groupBy(F.col("name").alias("era_name")).agg(F.min("id").alias("until"))
    steps = held.select("doc_id", "page", "entity", F.explode("steps").alias("s")).join(named, F.col("s.era_name") == F.col("era_name"))
    lists = steps.select("doc_id", "page", "entity", "until", F.col("s.i").alias("i"), F.col("s.before").alias("categories")).unionByName(
        held.select("doc_id", "page", "entity", F.lit(_AFTER_ALL).alias("until"), F.lit(0).alias("i"), F.col("current").alias("categories")))
    in_order = Window.partitionBy("doc_id", "page").orderBy("until", "i")
    spans = lists.withColumn("after", F.lag("until").over(in_order)).join(debuts, "entity")
    ids = [r["id"] for r in eras.select("id").distinct().collect()]  # one number per era
    lived = F.filter(F.array(*map(F.lit, ids)).cast("array<bigint>"), lambda era: (
        (era >= F.col("debut_era")) & (era <= F.col("until")) & (F.col("after").isNull() | (era > F.col("after")))))
    return (
        spans.select("entity", "categories", F.explode(lived).alias("era_id"))
        .select("era_id", F.explode("categories").alias("category"), "entity").where(F.col("category").isNotNull()).distinct()
        .groupBy("era_id", "category").agg(F.count(F.lit(1)).alias("entities")))


def category_churn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per era and category, how many entities joined and how many left through a category change."""
    return churn(_held(spark, sf_dir), computed_warehouse(spark, sf_dir, ["eras"])["eras"])


def category_population(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per era and category, how many entities hold the category."""
    w = computed_warehouse(spark, sf_dir, ["eras", "family_members", "era_families", "initial_categories", "era_categories"])
    return population(_held(spark, sf_dir), w["eras"], debuts_of(w))

"""One wide row per entity with everything the warehouse links to its name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.documents import landed_documents
from strata.plans.marts import computed_warehouse, debuts_of
from strata.plans.quality import current_categories

LISTS = ("families", "original_categories", "current_categories", "skills")


def entity_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Families, debut era, original and current categories, skills and score of every entity name.

    All facts are stacked and grouped by name once. Lists hold distinct names in order and are empty
    where there are none.
    """
    w = computed_warehouse(spark, sf_dir, ["entities", "family_members", "skill_members", "initial_categories",
                                           "era_families", "era_categories", "entity_stats"])
    now = landed_documents(spark, sf_dir, ("entity",), carry=["fetch_id", "name", "document"],
                           keys={"entity": ("categories", "past_categories")})
    facts = [
        w["entities"].select(F.col("name").alias("entity"), F.lit(True).alias("known")),
        w["family_members"].select("entity", F.col("family").alias("families")),
        w["skill_members"].select("entity", F.col("skill").alias("skills")),
        w["initial_categories"].select("entity", F.col("category").alias("original_categories")),
        now.select(F.col("name").alias("entity"), F.explode(current_categories()).alias("current_categories")),
        debuts_of(w),
        w["entity_stats"].select("entity", F.col("value").alias("score")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    merged = stacked.groupBy("entity").agg(
        F.bool_or("known").alias("known"), F.max("debut_era").alias("debut_era"), F.sum("score").cast("bigint").alias("score"),
        *[F.array_sort(F.collect_set(name)).alias(name) for name in LISTS])
    return merged.where("known").select(
        "entity", "families", "debut_era", "original_categories", "current_categories", "skills", "score")

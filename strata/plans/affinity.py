"""Which skills are typical of which category, over the entities that have both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.documents import landed_documents
from strata.plans.marts import computed_warehouse
from strata.plans.quality import current_categories


def affinity(entities: DataFrame, members: DataFrame) -> DataFrame:
    """One row per category and skill that an entity has both of: shared, holders, learners and lift.

    ``entities`` has an entity's name and its ``categories`` (an array), ``members`` pairs of skill and entity. NULL
    names, repeated rows and members that are no entity count nowhere. Entities that hold the same categories are
    counted together, so a skill sends on one row per set of categories and not one per entity and category.
    """
    known = (
        entities.where(F.col("name").isNotNull()).groupBy("name")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array_compact("categories"))))).alias("held"))
        .checkpoint())  # read three times, and cutting it out of the documents costs far more than its rows
    learned = members.where(F.col("skill").isNotNull()).select("skill", F.col("entity").alias("name")).distinct()
    by_set = learned.join(known, "name").groupBy("skill", "held").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    learners = by_set.groupBy("skill").agg(F.sum("n").alias("learners"))
    shared = by_set.select("skill", F.explode("held").alias("category"), "n").groupBy("category", "skill").agg(F.sum("n").alias("shared"))
    holders = known.select(F.explode("held").alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("holders"))
    total = known.agg(F.count(F.lit(1))).scalar()
    return shared.join(holders, "category").join(learners, "skill").select(
        "category", "skill", "shared", "holders", "learners",
        ((F.col("shared") / F.col("holders")) / (F.col("learners") / total)).alias("lift"))


def skill_affinity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much more common each skill is among a category's current holders than among all entities."""
    held = landed_documents(spark, sf_dir, ("entity",), carry=["fetch_id", "name", "document"],
                            keys={"entity": ("categories", "past_categories")})
    members = computed_warehouse(spark, sf_dir, ["skill_members"])["skill_members"]
    return affinity(held.select("name", F.coalesce(current_categories(), F.array().cast("array<string>")).alias("categories")), members)

"""Marts over the warehouse tables: member counts with neighbour gaps, scores, and entries per era.

Each mart is a function of warehouse DataFrames, so it runs the same over freshly computed
tables or over the stored warehouse; the ``(spark, sf_dir)`` functions wire it to the fetch
tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.gaps import neighbour_gaps
from strata.operators.pivot import pivot_counts
from strata.plans.specs import TABLES
from strata.plans.warehouse import landed_for, table_rows

DEFAULT_ERAS = list(range(1, 9))


@dataclass
class Warehouse:
    """The warehouse tables a mart may read, by table name."""

    tables: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def computed_warehouse(spark: SparkSession, sf_dir: str, names: list[str]) -> Warehouse:
    """Warehouse tables computed straight from the fetch tables (no link ids; marts do not read them).

    The landed documents of the feeds the tables need are defined once; each table reads them.
    """
    landed = landed_for(spark, sf_dir, names)
    return Warehouse({n: table_rows(landed.where(F.col("feed") == TABLES[n].feed), TABLES[n], link_ids=False) for n in names})


# -- member counts -----------------------------------------------------------------------------


def category_counts(categories: DataFrame, members: DataFrame) -> DataFrame:
    """Current members per category name, empty categories included, ascending with gaps.

    Members are counted per category first (a map-side partial aggregate, so a category held by
    a large share of all entities costs one row per task), then joined to the distinct names
    of the dimension. A name listed k times in the dimension counts its members k times, as a
    left join of the dimension to the link rows would.
    """
    counted = members.where(F.col("entity").isNotNull()).groupBy("category").agg(F.count("entity").alias("_n"))
    names = categories.groupBy(F.col("name").alias("category")).agg(F.count(F.lit(1)).alias("_k"))
    joined = names.join(counted, "category", "left").select(
        "category", (F.coalesce(F.col("_n"), F.lit(0)) * F.col("_k")).cast("bigint").alias("member_count")
    )
    return neighbour_gaps(joined, "category", "member_count", descending=False)


def skill_counts(members: DataFrame) -> DataFrame:
    """Members per skill, largest first, with gaps; skills absent from the link table are absent."""
    counted = members.groupBy("skill").agg(F.count("entity").cast("bigint").alias("member_count"))
    return neighbour_gaps(counted, "skill", "member_count", descending=True)


def entity_scores(stats: DataFrame) -> DataFrame:
    """Sum of stat values per entity name; NULL when all are NULL; by score descending, then name."""
    scores = stats.groupBy("entity").agg(F.sum("value").cast("bigint").alias("score"))
    return scores.orderBy(F.col("score").desc_nulls_last(), F.col("entity").asc())


# -- debut eras and entries per era -----------------------------------------------------------


def entity_debuts(family_members: DataFrame, era_families: DataFrame, initial_categories: DataFrame,
                  era_categories: DataFrame) -> DataFrame:
    """Per entity, the latest of its family's era and the eras that introduced its original categories.

    Equal to the maximum of ``greatest(family era, category era)`` over the four-way join, but
    computed as two per-entity maxima joined on entity, which never forms the cross product of
    an entity's families and categories. Entities missing either side have no debut.

    Links per entity and per family grow with the warehouse, and a table cut out of arrays is many times larger
    than the documents Spark judges it by. So these joins sort both sides and never gather one on the driver. Only tables with one row per category or era
    are sent to all tasks.
    """
    family_era = (
        family_members.join(era_families.hint("merge"), "family", "inner")
        .where(F.col("entity").isNotNull())
        .groupBy("entity").agg(F.max("era_id").alias("_family_era"))
    )
    category_era = era_categories.groupBy("category").agg(F.max("era_id").alias("_category_era"))
    original_era = (
        initial_categories.join(F.broadcast(category_era), "category", "inner")
        .groupBy("entity").agg(F.max("_category_era").alias("_original_era"))
    )
    return family_era.join(original_era.hint("merge"), "entity", "inner").select(
        "entity", F.greatest("_family_era", "_original_era").cast("bigint").alias("debut_era")
    )


def era_successor_table(eras: DataFrame) -> DataFrame:
    """Each distinct era id with the next larger existing era id (NULL for the largest).

    The window runs over the distinct ids of the era dimension, a handful of rows.
    """
    ids = eras.select(F.col("id").alias("era_id")).distinct()
    return ids.select("era_id", F.lead("era_id").over(Window.orderBy("era_id")).alias("next_era_id"))


def category_entries(categories: DataFrame, eras: DataFrame, family_members: DataFrame, era_families: DataFrame,
                     initial_categories: DataFrame, era_categories: DataFrame,
                     category_history: DataFrame) -> DataFrame:
    """Distinct (category, era_id, entity) events of entering a category.

    Debut events: each dimension category with its original members that have a debut, at the
    debut era; a category with none gives (category, NULL, NULL). Change events: each history
    row whose era name is a known era, at the next existing era (NULL after the last one).
    """
    debuts = entity_debuts(family_members, era_families, initial_categories, era_categories)
    entered = initial_categories.join(debuts.hint("merge"), "entity", "inner").select(
        "category", F.col("debut_era").alias("era_id"), "entity"
    )
    names = categories.select(F.col("name").alias("category")).distinct()
    # A left join of the few names to the entry rows would shuffle on category, and one
    # category may hold a large share of all entities. A semi join against the small name table
    # (broadcast once measured) keeps the entry rows where they are; names without entries are
    # found from the distinct entered categories, a partial aggregate.
    with_entries = entered.join(names, "category", "left_semi")
    empty = names.join(entered.select("category").distinct(), "category", "left_anti").select(
        "category", F.lit(None).cast("bigint").alias("era_id"), F.lit(None).cast("string").alias("entity"))
    debut_events = with_entries.select("category", "era_id", "entity").unionByName(empty)
    successors = era_successor_table(eras)
    era_ids = eras.select(F.col("name").alias("era_name"), F.col("id").alias("_era"))
    change_events = (
        category_history.join(F.broadcast(era_ids), "era_name", "inner")
        .join(F.broadcast(successors), F.col("_era") == F.col("era_id"), "left")
        .select("category", F.col("next_era_id").alias("era_id"), "entity")
    )
    return debut_events.unionByName(change_events).distinct()


def category_by_era(entries: DataFrame, eras: list[int] | None = None, labels: list[str] | None = None) -> DataFrame:
    """Pivot of entry events: one row per category, one column per era counting its entities."""
    eras = eras or DEFAULT_ERAS
    labels = labels or [f"era_{e}" for e in eras]
    return pivot_counts(entries, "category", "era_id", "entity", eras, labels).orderBy("category")


def category_era_long(entries: DataFrame) -> DataFrame:
    """Entry counts per (category, era) over every era id that occurs, for eras beyond a fixed pivot."""
    return (
        entries.where(F.col("era_id").isNotNull() & F.col("entity").isNotNull())
        .groupBy("category", "era_id").agg(F.count(F.lit(1)).cast("bigint").alias("entries"))
    )


def entries_of(w: Warehouse) -> DataFrame:
    """Entry events over the tables of a warehouse."""
    return category_entries(w["categories"], w["eras"], w["family_members"], w["era_families"],
                            w["initial_categories"], w["era_categories"], w["category_history"])


def debuts_of(w: Warehouse) -> DataFrame:
    """Debut eras over the tables of a warehouse."""
    return entity_debuts(w["family_members"], w["era_families"], w["initial_categories"], w["era_categories"])


ENTRY_TABLES = ["categories", "eras", "family_members", "era_families", "initial_categories",
                "era_categories", "category_history"]

# -- queries -----------------------------------------------------------------------------------


def mart_category_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current members per category, empty ones included, by count ascending with neighbour gaps."""
    w = computed_warehouse(spark, sf_dir, ["categories", "category_members"])
    return category_counts(w["categories"], w["category_members"])


def mart_skill_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Members per skill, largest first, with neighbour gaps."""
    w = computed_warehouse(spark, sf_dir, ["skill_members"])
    return skill_counts(w["skill_members"])


def mart_entity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum of all stat values per entity, by total descending, then name."""
    w = computed_warehouse(spark, sf_dir, ["entity_stats"])
    return entity_scores(w["entity_stats"])


def mart_category_by_era(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many entities enter each category in each of eras 1 to 8 (debuts and later changes)."""
    return category_by_era(entries_of(computed_warehouse(spark, sf_dir, ENTRY_TABLES)))


def entity_debut(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per entity, the era in which it could first appear."""
    return debuts_of(computed_warehouse(spark, sf_dir, ["family_members", "era_families", "initial_categories", "era_categories"]))


def category_entries_by_era(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The distinct (category, era_id, entity) entry events behind the category-by-era mart."""
    return entries_of(computed_warehouse(spark, sf_dir, ENTRY_TABLES))


def category_era_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Long form of the category-by-era mart over every era that exists."""
    return category_era_long(entries_of(computed_warehouse(spark, sf_dir, ENTRY_TABLES)))


def era_successors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each era id with the next existing era id."""
    return era_successor_table(computed_warehouse(spark, sf_dir, ["eras"])["eras"])

"""Load one warehouse table: land its feed, stage the files, append the new rows, read the table.

Every step skips what an earlier run has done, so a load that is repeated adds nothing and one that
was stopped goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.jobs import land_feeds
from strata.plans.specs import TABLES
from strata.plans.stored import table_or_empty
from strata.session import new_work_folder
from strata.sources.landing import Layout
from strata.sources.staging import stage
from strata.streaming.loaders import load_batches


def run_table_load(spark: SparkSession, fetch_root: str, layout: Layout, table: str) -> DataFrame:
    """Bring ``table`` of the warehouse up to date with the fetch tables and return it."""
    feed = TABLES[table].feed
    land_feeds(spark, fetch_root, layout, (feed,))
    stage(spark, layout, (feed,))
    load_batches(spark, layout, [table])
    return table_or_empty(spark, layout, table)


def _load(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return run_table_load(spark, sf_dir, Layout(new_work_folder(spark, f"load-{table}")), table)


def load_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Category dimension: id and name of every landed category document, page 0."""
    return _load(spark, sf_dir, "categories")


def load_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Skill dimension: id and name of every landed skill document, page 0."""
    return _load(spark, sf_dir, "skills")


def load_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Entity dimension: id and name of every landed entity document."""
    return _load(spark, sf_dir, "entities")


def load_eras(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Era dimension: id and name of every landed era document, page 0."""
    return _load(spark, sf_dir, "eras")


def load_category_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current category membership: one row per member listed on every landed category page."""
    return _load(spark, sf_dir, "category_members")


def load_skill_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which entities learn each skill: one row per learner on every landed skill page."""
    return _load(spark, sf_dir, "skill_members")


def load_entity_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stat values: one row per stat of every landed entity document."""
    return _load(spark, sf_dir, "entity_stats")


def load_family_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Family membership: one row per variety of every landed family document."""
    return _load(spark, sf_dir, "family_members")


def load_era_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Families each era introduces: one row per family on every landed era page."""
    return _load(spark, sf_dir, "era_families")


def load_era_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Categories each era introduces: one row per category on every landed era page."""
    return _load(spark, sf_dir, "era_categories")


def load_initial_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Original categories of each landed entity, restored from its rotated history."""
    return _load(spark, sf_dir, "initial_categories")


def load_category_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Category changes: per landed entity, one row per category held after each history era."""
    return _load(spark, sf_dir, "category_history")

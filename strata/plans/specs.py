"""Feed and table specifications.

A feed is one collection of documents fetched from the source (one fetch table each). A table
spec says how one warehouse table is cut out of a feed's landed documents. All domain names
live here; the operators only see paths, column names and types.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column as SparkColumn

from strata.functions.documents import rotate_history

# A document step: (pruned Variant document, its top-level keys) -> new Variant document.
DocumentStep = Callable[[SparkColumn, tuple[str, ...]], SparkColumn]


@dataclass(frozen=True)
class FeedSpec:
    """One document feed.

    ``keep``        top-level keys a landed document keeps; every one must be present.
    ``optional``    keys kept only when present (the page number of a paged document).
    ``not_null``    kept keys whose JSON value may not be null for the document to land.
    ``transforms``  document steps applied in order after pruning, exactly once, before landing.
    """

    name: str
    table: str
    keep: tuple[str, ...]
    not_null: tuple[str, ...] = ("id", "name")
    optional: tuple[str, ...] = ("page",)
    transforms: tuple[DocumentStep, ...] = ()

    @property
    def kept_keys(self) -> tuple[str, ...]:
        return self.keep + tuple(k for k in self.optional if k not in self.keep)

    def without_transforms(self) -> "FeedSpec":
        return replace(self, transforms=())


def restore_original_categories(doc: SparkColumn, keys: tuple[str, ...]) -> SparkColumn:
    """The entity feed's step: rotate the category history so the current list is the original."""
    return rotate_history(doc, keys)


# The five document feeds: feed name, fetch table, kept keys.
FEEDS: dict[str, FeedSpec] = {
    "entity": FeedSpec(
        "entity",
        "entity_docs",
        ("id", "name", "stats", "past_categories", "categories"),
        not_null=("id", "name", "past_categories"),
        transforms=(restore_original_categories,),
    ),
    "category": FeedSpec("category", "category_docs", ("id", "name", "members")),
    "skill": FeedSpec("skill", "skill_docs", ("id", "name", "learned_by")),
    "family": FeedSpec("family", "family_docs", ("id", "name", "varieties")),
    "era": FeedSpec("era", "era_docs", ("id", "name", "families", "categories")),
}

FEED_ORDER: tuple[str, ...] = ("entity", "category", "skill", "family", "era")

LISTINGS_TABLE = "listings"


@dataclass(frozen=True)
class Column:  # a warehouse column spec, not a Spark Column
    """A warehouse column: ``name`` taken from ``path`` of ``source`` and cast to ``dtype``.

    ``source`` is ``"doc"`` for the document itself, ``"outer"`` for an element of the first
    flattened array and ``"inner"`` for an element of the second.
    """

    name: str
    source: str
    path: str
    dtype: str
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """How one warehouse table is loaded from a feed.

    ``explode``  the array path flattened in the document, then optionally a second array path
                 inside each element (inner join semantics: empty or absent arrays give no row).
    ``element``  Spark DDL types the array elements are read as.
    ``first_page_only``  dimensions keep page 0 only, since later pages repeat id and name.
    ``link_id``  whether rows get a dense surrogate id continuing across loads.
    """

    name: str
    feed: str
    columns: tuple[Column, ...]
    explode: tuple[str, ...] = ()
    element: tuple[str, ...] = ()
    first_page_only: bool = False
    link_id: bool = False

    @property
    def output_columns(self) -> list[str]:
        cols = [c.name for c in self.columns]
        return (["link_id"] + cols) if self.link_id else cols

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]


def _dimension(name: str, feed: str, first_page_only: bool) -> TableSpec:
    return TableSpec(
        name,
        feed,
        (Column("id", "doc", "$.id", "bigint", True), Column("name", "doc", "$.name", "string", True)),
        first_page_only=first_page_only,
    )


_NAME_REF = "struct<name:string>"

# The twelve warehouse tables, in load order.
TABLES: dict[str, TableSpec] = {
    "categories": _dimension("categories", "category", True),
    "skills": _dimension("skills", "skill", True),
    "entities": _dimension("entities", "entity", False),
    "eras": _dimension("eras", "era", True),
    "category_members": TableSpec(
        "category_members",
        "category",
        (
            Column("category", "doc", "$.name", "string", True),
            Column("entity", "outer", "entity.name", "string"),
        ),
        explode=("$.members",),
        element=(f"struct<entity:{_NAME_REF}>",),
        link_id=True,
    ),
    "skill_members": TableSpec(
        "skill_members",
        "skill",
        (
            Column("skill", "doc", "$.name", "string", True),
            Column("entity", "outer", "name", "string"),
        ),
        explode=("$.learned_by",),
        element=(_NAME_REF,),
        link_id=True,
    ),
    "entity_stats": TableSpec(
        "entity_stats",
        "entity",
        (
            Column("entity", "doc", "$.name", "string", True),
            Column("stat", "outer", "stat.name", "string"),
            Column("value", "outer", "base_value", "bigint"),
        ),
        explode=("$.stats",),
        element=(f"struct<stat:{_NAME_REF},base_value:bigint>",),
        link_id=True,
    ),
    "family_members": TableSpec(
        "family_members",
        "family",
        (
            Column("family", "doc", "$.name", "string", True),
            Column("entity", "outer", "entity.name", "string"),
        ),
        explode=("$.varieties",),
        element=(f"struct<entity:{_NAME_REF}>",),
        link_id=True,
    ),
    "era_families": TableSpec(
        "era_families",
        "era",
        (
            Column("era_id", "doc", "$.id", "bigint", True),
            Column("family", "outer", "name", "string"),
        ),
        explode=("$.families",),
        element=(_NAME_REF,),
        link_id=True,
    ),
    "initial_categories": TableSpec(
        "initial_categories",
        "entity",
        (
            Column("entity", "doc", "$.name", "string", True),
            Column("category", "outer", "category.name", "string", True),
        ),
        explode=("$.categories",),
        element=(f"struct<category:{_NAME_REF}>",),
        link_id=True,
    ),
    "era_categories": TableSpec(
        "era_categories",
        "era",
        (
            Column("era_id", "doc", "$.id", "bigint", True),
            Column("category", "outer", "name", "string", True),
        ),
        explode=("$.categories",),
        element=(_NAME_REF,),
        link_id=True,
    ),
    "category_history": TableSpec(
        "category_history",
        "entity",
        (
            Column("entity", "doc", "$.name", "string", True),
            Column("era_name", "outer", "era.name", "string", True),
            Column("category", "inner", "category.name", "string", True),
        ),
        explode=("$.past_categories", "categories"),
        element=(
            f"struct<era:{_NAME_REF},categories:array<struct<category:{_NAME_REF}>>>",
            f"struct<category:{_NAME_REF}>",
        ),
        link_id=True,
    ),
}

# Consumers of each feed's staging table, one incremental stream each.
CONSUMERS: dict[str, tuple[str, ...]] = {
    feed: tuple(name for name, spec in TABLES.items() if spec.feed == feed) for feed in FEED_ORDER
}

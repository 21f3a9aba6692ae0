"""Repair references whose misspelt name matches no document by following their URL.

Link tables refer to documents by name. Where a name matches none, the URL that stands beside it in the landed
document still ends in the id of the document that was meant. Repaired copies of the link tables take that
document's name; the loaded tables stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.documents import landed_documents
from strata.plans.specs import FEED_ORDER, TABLES, Column, TableSpec
from strata.plans.warehouse import keys_read, table_rows
from strata.session import new_work_folder
from strata.sources.tables import DOCUMENT_FILES

URL = "_url_of_"


@dataclass(frozen=True)
class Reference:
    """A link table's column that names documents of the feed ``target``."""

    table: str
    column: str
    target: str

    @property
    def source(self) -> str:
        return f"{self.table}.{self.column}"


REFERENCES = (
    Reference("category_members", "entity", "entity"),
    Reference("skill_members", "entity", "entity"),
    Reference("family_members", "entity", "entity"),
    Reference("era_families", "family", "family"),
    Reference("initial_categories", "category", "category"),
    Reference("category_history", "category", "category"),
    Reference("category_history", "era_name", "era"),
)
# Every page of an entity or family document counts as a document, of the others only the first.
FIRST_PAGE_ONLY = ("category", "era")


def with_urls(spec: TableSpec) -> TableSpec:
    """``spec`` with one more column per reference, ``_url_of_<column>``: the URL beside the name."""
    named = {r.column for r in REFERENCES if r.table == spec.name}
    urls = tuple(Column(URL + c.name, c.source, c.path.removesuffix("name") + "url", "string") for c in spec.columns if c.name in named)
    return replace(spec, columns=spec.columns + urls, element=tuple(e.replace("<name:string>", "<name:string,url:string>") for e in spec.element))


def url_id(url: F.Column) -> F.Column:
    """The last segment of a URL's path as a number; NULL where it is no whole number."""
    path = F.regexp_replace(url, r"[?#].*$", "")
    return F.regexp_extract(path, r"/([0-9]+)/?$", 1).try_cast("bigint")


def broken_references(links: dict[str, DataFrame], targets: DataFrame) -> DataFrame:
    """References that match no target's name: source, name, url, repaired_name (NULL if the URL leads nowhere), refs.

    ``links`` are link rows with their URLs by table, ``targets`` the documents: feed, doc_id, name.
    """
    def counted(r: Reference) -> DataFrame:
        name = F.col(r.column).alias("name")
        rows = links[r.table].where(F.col(r.column).isNotNull()).groupBy(name, F.col(URL + r.column).alias("url"))
        return rows.agg(F.count(F.lit(1)).alias("refs")).select(F.lit(r.source).alias("source"), F.lit(r.target).alias("feed"), "name", "url", "refs")

    every = reduce(lambda a, b: a.unionByName(b), [counted(r) for r in REFERENCES])
    broken = every.join(targets.select("feed", "name").distinct(), ["feed", "name"], "left_anti").withColumn("doc_id", url_id(F.col("url")))
    meant = targets.groupBy("feed", "doc_id").agg(F.min("name").alias("repaired_name"))
    return broken.join(meant, ["feed", "doc_id"], "left").select("source", "name", "url", "repaired_name", "refs")


def repaired_rows(rows: DataFrame, table: str, repairs: DataFrame) -> DataFrame:
    """The link rows of ``table`` with repaired names; all other names stay, and the URLs are left out."""
    for r in (r for r in REFERENCES if r.table == table):
        found = repairs.where((F.col("source") == r.source) & F.col("repaired_name").isNotNull()).select(
            F.col("name").alias("_name"), F.col("url").alias("_url"), "repaired_name")
        rows = rows.join(found, (rows[r.column] == found["_name"]) & (rows[URL + r.column] == found["_url"]), "left").withColumn(
            r.column, F.coalesce("repaired_name", r.column)).drop("_name", "_url", "repaired_name")
    return rows.select(*[c.name for c in TABLES[table].columns])


def write_repaired(docs: DataFrame, folder: str) -> DataFrame:
    """Write repaired copies of the link tables cut from landed ``docs`` to ``folder``; returns what was broken.

    ``folder`` must be new. It gets one Parquet table per link table, without link ids, and ``repairs`` with the broken
    references. The copies depend on ``docs`` alone, so another run writes the same rows.
    """
    spark = docs.sparkSession
    tables = dict.fromkeys(r.table for r in REFERENCES)
    links = {t: table_rows(docs.where(F.col("feed") == TABLES[t].feed), with_urls(TABLES[t]), link_ids=False) for t in tables}
    targets = docs.where((F.col("page") == 0) | ~F.col("feed").isin(*FIRST_PAGE_ONLY)).where(F.col("name").isNotNull())
    broken_references(links, targets.select("feed", "doc_id", "name")).write.parquet(f"{folder}/repairs")
    repairs = spark.read.parquet(f"{folder}/repairs")
    for table, rows in links.items():
        repaired_rows(rows, table, repairs).write.parquet(f"{folder}/{table}")
    return repairs


def repair_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Broken references with the names that their URLs lead to; repaired link tables go to a fresh folder."""
    folder = new_work_folder(spark, "repaired")
    keys = keys_read([r.table for r in REFERENCES])
    landed_documents(spark, sf_dir, FEED_ORDER, carry=["fetch_id", "name", "document"], keys=keys).write.options(**DOCUMENT_FILES).partitionBy("feed").parquet(f"{folder}/documents")
    docs = spark.read.schema("doc_id bigint, page bigint, name string, document variant, feed string").parquet(f"{folder}/documents")
    return write_repaired(docs, f"{folder}/tables")

"""Stored warehouse tables: rows in batches, ids from their places in the files, versions swapped in whole.

    warehouse/<table>/version=<v>/batch=<n>/          rows, with the id and page of the document they were cut from
    warehouse/_files/<table>/version=<v>/batch=<n>/   one row per file: how many rows it has and their first link id
    warehouse/_consumed/table_name=<t>/batch=<n>/     how many staged documents the batch was loaded from
    warehouse/_versions/                              table_name, version: the highest is the one that readers see

A batch is written once. Its link ids are not stored with the rows: a row's id is the first one of its
file plus its place there, so rows need no pass of their own to be numbered, and a new batch reads this
log and not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import documents as D
from strata.plans.specs import TABLES, TableSpec
from strata.plans.warehouse import table_rows
from strata.sources.landing import Layout, read_if_exists

ORIGIN = ["_doc_id", "_page"]  # the document that a stored row was cut from
FILES = "file string, first_id bigint, n_rows bigint, batch int"
CONSUMED = "docs bigint, table_name string, batch int"
VERSIONS = "table_name string, version int"


def current_version(spark: SparkSession, layout: Layout, table: str) -> int:
    versions = read_if_exists(spark, layout.table("_versions"), schema=VERSIONS)
    return 0 if versions is None else versions.where(F.col("table_name") == table).agg(F.max("version")).first()[0] or 0


def rows_with_origin(docs: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of ``spec`` cut from ``docs`` (``document``, ``page``), each with its ``ORIGIN``."""
    origin = docs.withColumns({"_doc_id": D.path_try_as(F.col("document"), "$.id", "bigint"), "_page": F.col("page").cast("bigint")})
    return table_rows(origin, spec, link_ids=False, keep=tuple(ORIGIN))


def write_rows(spark: SparkSession, layout: Layout, spec: TableSpec, rows: DataFrame, version: int, batch: int) -> None:
    """Write one batch of a table's version and number its rows after those of earlier batches."""
    path = f"{layout.table(spec.name)}/version={version}/batch={batch}"
    rows.write.mode("overwrite").parquet(path)
    if not spec.link_id:
        return
    log = f"{layout.table('_files')}/{spec.name}/version={version}"
    numbered = read_if_exists(spark, log, schema=FILES)
    last = None if numbered is None else numbered.where(F.col("batch") < batch).agg(F.max(F.col("first_id") + F.col("n_rows") - 1)).first()[0]
    files = spark.read.schema(rows.schema).parquet(path).groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count(F.lit(1)).alias("n_rows"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file of the batch
    first = F.coalesce(F.sum("n_rows").over(before), F.lit(0)) + F.lit((last or 0) + 1)
    files.select("file", first.alias("first_id"), "n_rows").write.mode("overwrite").parquet(f"{log}/batch={batch}")


def append_batch(spark: SparkSession, layout: Layout, spec: TableSpec, docs: DataFrame, batch: int) -> None:
    """Load one batch of staged documents into a table; a batch that is loaded again replaces itself."""
    write_rows(spark, layout, spec, rows_with_origin(docs, spec), current_version(spark, layout, spec.name), batch)
    consumed = docs.agg(F.count(F.lit(1)).alias("docs"))
    consumed.write.mode("overwrite").parquet(f"{layout.table('_consumed')}/table_name={spec.name}/batch={batch}")


def consumed(spark: SparkSession, layout: Layout) -> DataFrame:
    """Every batch that a table has loaded: docs, table_name, batch."""
    log = read_if_exists(spark, layout.table("_consumed"), schema=CONSUMED)
    return spark.createDataFrame([], CONSUMED) if log is None else log


def stored_rows(spark: SparkSession, layout: Layout, table: str) -> DataFrame | None:
    """The rows that readers see, with their ``ORIGIN`` and batch and without link ids; None before the first load."""
    return read_if_exists(spark, f"{layout.table(table)}/version={current_version(spark, layout, table)}")


def read_table(spark: SparkSession, layout: Layout, table: str, link_ids: bool = True) -> DataFrame | None:
    """A loaded warehouse table, or None before its first load. Leave out ``link_ids`` where nothing reads them."""
    spec, rows = TABLES[table], stored_rows(spark, layout, table)
    if rows is None or not (spec.link_id and link_ids):
        return None if rows is None else rows.select(*[c.name for c in spec.columns])
    version = current_version(spark, layout, table)
    files = spark.read.schema(FILES).parquet(f"{layout.table('_files')}/{table}/version={version}").select("file", "first_id")
    placed = rows.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("_place"))
    return placed.join(files, "file").withColumn("link_id", F.col("first_id") + F.col("_place")).select(*spec.output_columns)


def table_or_empty(spark: SparkSession, layout: Layout, table: str, link_ids: bool = True) -> DataFrame:
    """As ``read_table``, without rows before the first load."""
    rows = read_table(spark, layout, table, link_ids)
    if rows is not None:
        return rows
    spec = TABLES[table]
    kinds = {c.name: c.dtype for c in spec.columns} | {"link_id": "bigint"}
    names = spec.output_columns if link_ids else [c.name for c in spec.columns]
    return spark.createDataFrame([], ", ".join(f"{name} {kinds[name]}" for name in names))

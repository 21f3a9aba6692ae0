"""Read the raw fetch tables a crawler hands over (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FETCH_COLUMNS = ("fetch_id", "url", "fetched_at", "body")
# For writing tables that hold whole documents. A reader takes thousands of rows of a row group at once, and one document
# can have many megabytes, so a row group is closed at this size (compressed), which is checked after every row.
DOCUMENT_FILES = {"parquet.block.size": str(4 << 20), "parquet.page.size.row.check.min": "1"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read one table of ``root``; selecting ``columns`` lets the scan read only those."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_fetches(spark: SparkSession, root: str, table: str, columns: tuple[str, ...] = FETCH_COLUMNS) -> DataFrame:
    """Fetch records of one document table: fetch_id, url, fetched_at, body."""
    # Bodies may repeat a key, also in a session that was not built here.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, root, table, columns)

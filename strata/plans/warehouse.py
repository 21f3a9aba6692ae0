"""The twelve warehouse tables: dimensions and links cut out of landed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.flatten import normalize
from strata.operators.guards import require_not_null
from strata.operators.surrogate import with_link_ids
from strata.plans.documents import landed_documents
from strata.plans.specs import TABLES, TableSpec


def table_rows(docs: DataFrame, spec: TableSpec, start: int = 0, link_ids: bool = True,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of one warehouse table from a DataFrame of landed documents (``document``, ``page``).

    Required columns are guarded so that a NULL fails the load; link tables get dense ids
    ``start+1 ..`` when ``link_ids`` is set. ``keep`` passes columns of ``docs`` through.
    """
    rows = require_not_null(normalize(docs, spec, keep=keep), spec.required, spec.name)
    if spec.link_id and link_ids:
        rows = with_link_ids(rows, start)
    return rows.select(*keep, *(spec.output_columns if spec.link_id and link_ids else [c.name for c in spec.columns]))


def keys_read(tables: list[str]) -> dict[str, tuple[str, ...]]:
    """Per feed, the top-level document keys that ``tables`` are cut from."""
    keys: dict[str, set[str]] = {}
    for spec in (TABLES[t] for t in tables):
        paths = [c.path for c in spec.columns if c.source == "doc"] + list(spec.explode[:1])
        keys.setdefault(spec.feed, set()).update(path.removeprefix("$.") for path in paths)
    return {feed: tuple(sorted(found)) for feed, found in keys.items()}


def landed_for(spark: SparkSession, sf_dir: str, tables: list[str]) -> DataFrame:
    """Landed documents of the feeds of ``tables``, holding only what those tables read."""
    keys = keys_read(tables)
    return landed_documents(spark, sf_dir, tuple(sorted(keys)), carry=["fetch_id", "document"], keys=keys)


def computed_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """One warehouse table computed from the fetch tables under ``sf_dir``, without writing anything."""
    return table_rows(landed_for(spark, sf_dir, [table]), TABLES[table])

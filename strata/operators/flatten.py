"""Cut warehouse rows out of documents: typed paths, then one row per array element."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import documents as D
from strata.plans.specs import TableSpec


def _field(struct: Column, path: str) -> Column:
    out = struct
    for part in path.split("."):
        out = out.getField(part)
    return out


def normalize(docs: DataFrame, spec: TableSpec, document: str = "document", page: str = "page",
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``spec`` from a DataFrame of Variant documents.

    Document-level columns are read with ``variant_get`` and cast; arrays are read as typed
    arrays and flattened with ``explode`` (never ``explode_outer``: an empty, null or absent
    array gives no row). Nothing is deduplicated. ``keep`` passes extra input columns through.
    """
    df = docs.where(F.col(page) == 0) if spec.first_page_only else docs
    doc = F.col(document)
    doc_cols = [D.path_as(doc, c.path, c.dtype).alias(c.name) for c in spec.columns if c.source == "doc"]
    if not spec.explode:
        return df.select(*keep, *doc_cols)
    doc_names = [c.name for c in spec.columns if c.source == "doc"]
    outer = D.path_as(doc, spec.explode[0], f"array<{spec.element[0]}>")
    df = df.select(*keep, *doc_cols, F.explode(outer).alias("_outer"))
    if len(spec.explode) > 1:
        df = df.select(*keep, *doc_names, "_outer", F.explode(_field(F.col("_outer"), spec.explode[1])).alias("_inner"))
    cols = []
    for c in spec.columns:
        if c.source == "doc":
            cols.append(F.col(c.name))
        else:
            src = F.col("_outer") if c.source == "outer" else F.col("_inner")
            cols.append(_field(src, c.path).cast(c.dtype).alias(c.name))
    return df.select(*keep, *cols)

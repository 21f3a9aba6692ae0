"""Check fetch records against a feed's rules and prepare the documents that may land."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import documents as D

# Rejection reasons, in the order they are checked.
NO_BODY = "no_body"
UNPARSEABLE = "unparseable"
MISSING_KEY = "missing_key"
NULL_VALUE = "null_value"
REASONS = (NO_BODY, UNPARSEABLE, MISSING_KEY, NULL_VALUE)


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def rejection_reason(body: Column, doc: Column, keep: tuple[str, ...], not_null: tuple[str, ...]) -> Column:
    """The first reason a fetch cannot land, or NULL when it can.

    ``doc`` is ``body`` parsed to a Variant. A JSON null counts as present for the key check;
    the ``not_null`` keys must then hold a non-null value.
    """
    all_present = _all([D.key_present(doc, k) for k in keep])
    some_null = _any([D.key_is_json_null(doc, k) for k in not_null])
    return (
        F.when(body.isNull(), F.lit(NO_BODY))
        .when(doc.isNull() | ~D.is_json_object_text(body), F.lit(UNPARSEABLE))
        .when(~all_present, F.lit(MISSING_KEY))
        .when(some_null, F.lit(NULL_VALUE))
    )


def parse_once(df: DataFrame, text: str, alias: str) -> DataFrame:
    """Add ``alias``: the JSON ``text`` column parsed into a Variant (NULL when it does not parse).

    The parse goes through a one-element ``explode``: the optimizer pushes filters on projected
    columns below the projection and would then repeat the parse once for every reference in
    the filter, but it cannot push a filter on a generated column below its generator, so each
    text is parsed exactly once whatever filters follow.
    """
    return df.select("*", F.explode(F.array(D.parse_body(F.col(text)))).alias(alias))


def classify(fetches: DataFrame, keep: tuple[str, ...], not_null: tuple[str, ...],
             body: str = "body") -> DataFrame:
    """Add ``doc`` (the parsed body, see ``parse_once``) and ``reason`` (NULL for a fetch that may land)."""
    parsed = parse_once(fetches, body, "doc")
    return parsed.withColumn("reason", rejection_reason(F.col(body), F.col("doc"), keep, not_null))


def prepared_documents(classified: DataFrame, keep: tuple[str, ...], optional: tuple[str, ...] = ("page",),
                       transforms: tuple = (), doc: str = "doc") -> DataFrame:
    """Valid fetches with their landing key and their document after the transform chain.

    The chain prunes the parsed body to its kept keys, then applies each of ``transforms`` (a
    function of the Variant document and its keys) in order. Adds ``doc_id`` (id as BIGINT),
    ``page`` (0 when absent), ``name`` and ``document``; the parsed body is dropped so that only
    the kept keys travel further.
    """
    keys = tuple(keep) + tuple(k for k in optional if k not in keep)
    out = classified.where(F.col("reason").isNull()).withColumn("document", D.keep_keys(F.col(doc), keep, optional))
    # Each step reads the previous step's projected column: a step refers to its input many
    # times, and handing it the input's expression tree would rebuild that tree at every use.
    for step in transforms:
        out = out.withColumn("document", step(F.col("document"), keys))
    return (
        out
        .withColumn("doc_id", D.path_try_as(F.col(doc), "$.id", "bigint"))
        .withColumn("page", F.coalesce(D.path_try_as(F.col(doc), "$.page", "bigint"), F.lit(0).cast("bigint")))
        .withColumn("name", D.path_try_as(F.col(doc), "$.name", "string"))
        .drop(doc, "body", "reason")
    )


def judged_documents(classified: DataFrame, keep: tuple[str, ...], optional: tuple[str, ...] = ("page",),
                     transforms: tuple = (), doc: str = "doc") -> DataFrame:
    """Every fetch with its verdict: valid ones carry key columns and their document, rejected
    ones their ``reason`` (and NULL key columns and document).

    The same columns as ``prepared_documents`` plus ``reason``, from one pass over the parsed
    bodies, so that landing and quarantine need not parse the fetches twice.
    """
    keys = tuple(keep) + tuple(k for k in optional if k not in keep)
    valid = F.col("reason").isNull()
    out = classified.withColumn("document", F.when(valid, D.keep_keys(F.col(doc), keep, optional)))
    for step in transforms:
        out = out.withColumn("document", step(F.col("document"), keys))
    return (
        out
        .withColumn("doc_id", F.when(valid, D.path_try_as(F.col(doc), "$.id", "bigint")))
        .withColumn("page", F.when(valid, F.coalesce(D.path_try_as(F.col(doc), "$.page", "bigint"), F.lit(0).cast("bigint"))))
        .withColumn("name", F.when(valid, D.path_try_as(F.col(doc), "$.name", "string")))
        .drop(doc, "body")
    )

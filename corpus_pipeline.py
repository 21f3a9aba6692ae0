"""Prepare a text corpus: drop toxic texts and copies, mix the sources, encode what is left.

Each stage takes (spark, docs, folder) and returns a DataFrame. All but the last return the columns
of ``docs``. ``run`` writes every stage's result as Parquet and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.byte_bpe import digest_round_trip
from strata.llm.exact_dedup import drop_exact_copies
from strata.llm.mixing import mix
from strata.llm.near_dedup import drop_near_copies
from strata.llm.shared import new_work_folder, read_table, through_file
from strata.llm.toxicity import drop_toxic, fit_on_labels


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_toxic(docs, fit_on_labels(spark, folder, docs))


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return digest_round_trip(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("mixture", mixed),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    work = new_work_folder(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = through_file(stage(spark, docs, folder), f"{work}/{i}")
    return docs

"""Small helpers of the corpus operators: reading tables, binding columns, work files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_work_folder
from strata.sources.tables import read_table

__all__ = ["bind", "new_work_folder", "read_table", "through_file", "unused", "whole_text", "words_of"]

# Characters of scripts that put no spaces between words, from Thai to Han. All of them stand beyond the alphabets
# of most texts, which one cheap range tells.
UNSPACED = (r"[\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{2FDF}\x{3005}-\x{3007}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
            r"\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]")
BEYOND = r"[^\x00-\x{DFF}]"


def whole_text(column: str = "text") -> Column:
    """The text with NULL read as the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of ``text`` as an array: what stands between white space, and every character of a script without it."""
    each = rf"\s+|(?<={UNSPACED})(?!\s)|(?<!\s)(?={UNSPACED})"
    beyond = (F.octet_length(text) > F.length(text)) & text.rlike(BEYOND)
    return F.when(beyond & text.rlike(UNSPACED), F.split(text, each)).otherwise(F.split(text, r"\s+"))


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` is called that."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, also where ``body`` uses it in a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def through_file(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to the shared ``folder`` and read it back: later steps neither recompute it nor need
    the executors that made it."""
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

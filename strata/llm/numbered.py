"""Rows packed in blocks whose values are numbered, so that each distinct value is looked up once.

A block holds many rows' values as numbers into its own list of distinct values. Only these lists are
exploded and joined, so a value that fills a third of the corpus meets a join once a block and not once
an occurrence. What the join finds goes back to the rows by position.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 16 << 20


def slices(batch: pa.RecordBatch, column: str = "text", block_chars: int = BLOCK_CHARS) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``block_chars`` bytes of ``column``; a longer text is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + block_chars, "right")))
        yield batch.slice(start, end - start)
        start = end


def block_numbers() -> Iterator[int]:
    """Block numbers that no other task of the job gives out."""
    number = TaskContext.get().partitionId() << 33
    while True:
        yield number
        number += 1


def packed(block: int, **arrays: pa.Array | np.ndarray) -> pa.RecordBatch:
    """A block as one row: its number, and every array as one list."""
    held = {name: pa.array(values) if isinstance(values, np.ndarray) else values for name, values in arrays.items()}
    lists = [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in held.values()]
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), *lists], ["block", *held])


def unpacked(block: pa.Table, name: str) -> pa.Array:
    """The array that ``packed`` stored under ``name``."""
    return block[name].combine_chunks().flatten()


def stored_by_block(blocks: DataFrame, folder: str) -> DataFrame:
    """``blocks`` written to the shared ``folder`` in buckets by ``block``, so that ``with_found`` moves none of them."""
    spark, name = blocks.sparkSession, f"blocks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks.write.bucketBy(buckets, "block").option("path", folder).option("compression", "zstd").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the name only; the files stay
    return stored


def entries(blocks: DataFrame, value: str) -> DataFrame:
    """Each block's distinct values: in_block, number and ``value``."""
    return blocks.select(F.col("block").alias("in_block"), F.posexplode("values").alias("number", value))


def with_found(blocks: DataFrame, found: DataFrame, expand: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``expand(block, rows)`` for each of ``blocks``, without its ``values``.

    ``found`` has in_block, number and what was found for each of the ``entries``; ``rows`` has the latter in the
    order of the values' numbers.
    """
    columns = [c for c in found.columns if c not in ("in_block", "number")]

    def in_order(block: pa.Table, rows: pa.Table) -> pa.Table:
        return expand(block, rows.sort_by("number").select(columns))

    return blocks.drop("values").groupBy("block").cogroup(found.groupBy("in_block")).applyInArrow(in_order, schema)

"""Exact duplicates through an extendible-hash index kept on shared files.

The index stores every normalised text in a bucket chosen by the leading bits of its hash. The
directory starts with one bucket and doubles: a bucket whose texts exceed the capacity splits on
the next bit. Texts that share all counted bits cannot be split apart, so such a bucket becomes a
chain of pages instead. One owner task at a time works through a page in key order, chains texts
whose hashes collide and compares their bytes. A key held by a third of all rows is therefore
spread over many pages and every task keeps only the distinct texts of one hash in memory. Where a
bucket has several pages, one text for each chain entry is then compared across them. A group is
named by its key and chain entry, so only equal bytes make texts equal.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import new_work_folder, read_table, through_file, unused, whole_text

# Space, tab, line feed, vertical tab, form feed and carriage return do not tell texts apart.
IGNORED = " \t\n\x0b\f\r"
BUCKET_BYTES = 16 << 20
ROW_BYTES = 64  # what a row costs beside its text, so that many empty texts also fill a bucket
ENTRY = ["key", "page", "entry"]
PLACED = "doc_id long, n_chars long, text_sha256 string, key long, page int, entry int, shown binary"
SAME = "key long, page int, entry int, first_page int, first_entry int"


def normalised(text: Column) -> Column:
    return F.translate(text, IGNORED, "")


def grow_directory(loads: np.ndarray, capacity: int) -> list[tuple[int, int, int]]:
    """Buckets as (first slot, slots, pages) for the bytes under each hash prefix.

    ``loads`` has a power of two entries, one per prefix. Splitting stops when a bucket fits or
    covers a single prefix; what is still too large there gets one page per ``capacity`` bytes.
    """
    total = np.concatenate([[0], np.cumsum(loads, dtype=np.int64)])
    buckets, waiting = [], [(0, len(loads))]
    while waiting:
        first, slots = waiting.pop()
        load = int(total[first + slots] - total[first])
        if load > capacity and slots > 1:
            waiting += [(first + slots // 2, slots // 2), (first, slots // 2)]
        else:
            buckets.append((first, slots, max(1, math.ceil(load / capacity))))
    return buckets


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")


def directory(texts: DataFrame, capacity: int) -> tuple[int, DataFrame]:
    """The number of prefix bits in use and a table from prefix to bucket and pages.

    The table has at most eight rows per ``capacity`` bytes of text.
    """
    spark = texts.sparkSession
    cost = F.col("n_bytes") + ROW_BYTES
    total = texts.agg(F.sum(cost)).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, total / capacity)))) + 2
    loads = np.zeros(1 << bits, dtype=np.int64)
    for row in texts.groupBy(_prefix(bits).alias("prefix")).agg(F.sum(cost).alias("load")).toLocalIterator():
        loads[row["prefix"]] = row["load"]
    slots = [(p, first, pages) for first, n, pages in grow_directory(loads, capacity) for p in range(first, first + n)]
    return bits, spark.createDataFrame(slots, "prefix long, bucket long, pages int")


def chain_collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive by page and key. Texts of one key form a chain; a row joins the entry with equal bytes.

    The row that opens an entry shows its text if the bucket has more pages to compare it with.
    """
    at, chain = None, []
    for batch in batches:
        columns = batch.to_pydict()
        digests, entries, shown = [], [], []
        for *place, pages, text in zip(columns["bucket"], columns["page"], columns["key"], columns["pages"], columns["text"]):
            if place != at:
                at, chain = place, []
            entry = next((i for i, (other, _) in enumerate(chain) if other == text), len(chain))
            shown.append(text if entry == len(chain) and pages > 1 else None)
            if entry == len(chain):
                chain.append((text, hashlib.sha256(text).hexdigest()))
            digests.append(chain[entry][1])
            entries.append(entry)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["n_chars"], pa.array(digests, pa.string()), batch["key"], batch["page"],
             pa.array(entries, pa.int32()), pa.array(shown, pa.binary())],
            ["doc_id", "n_chars", "text_sha256", *ENTRY, "shown"])


def match_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of several pages arrive by key; each is matched with the first one that has equal bytes."""
    at, chain = None, []
    for batch in batches:
        columns, first = batch.to_pydict(), []
        for key, page, entry, text in zip(*(columns[c] for c in (*ENTRY, "shown"))):
            if key != at:
                at, chain = key, []
            same = next((place for other, place in chain if other == text), None)
            if same is None:
                same = (page, entry)
                chain.append((text, same))
            first.append(same)
        pages, entries = ([place[i] for place in first] for i in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ENTRY), pa.array(pages, pa.int32()), pa.array(entries, pa.int32())], [*ENTRY, "first_page", "first_entry"])


def _indexed(docs: DataFrame, capacity: int) -> DataFrame:
    """``exact_groups`` with the ``key`` of each text."""
    folder = new_work_folder(docs.sparkSession, "exact-index")
    text = whole_text()
    texts = through_file(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.length(text).cast("long").alias("n_chars"),
                    normalised(text).alias("kept_text"))
        .select("doc_id", "n_chars", F.xxhash64("kept_text").alias("key"),
                F.octet_length("kept_text").cast("long").alias("n_bytes"), F.encode("kept_text", "UTF-8").alias("text")),
        f"{folder}/texts")
    bits, slots = directory(texts, capacity)
    pages = (
        texts.withColumn("prefix", _prefix(bits)).join(F.broadcast(slots), "prefix")
        .select("doc_id", "n_chars", "key", "text", "bucket", "pages",
                F.pmod(F.xxhash64("doc_id"), F.col("pages")).cast("int").alias("page"))
        .repartition("bucket", "page").sortWithinPartitions("bucket", "page", "key"))
    placed = through_file(pages.mapInArrow(chain_collisions, PLACED), f"{folder}/placed")
    shown = placed.filter(F.col("shown").isNotNull()).select(*ENTRY, "shown").repartition("key").sortWithinPartitions(*ENTRY)
    # Rows are counted for each entry, so those of a hot text never meet in one task.
    best = F.struct("n_chars", (-F.col("doc_id")).alias("rank"))
    entries = placed.groupBy(*ENTRY).agg(F.max(best).alias("best"), F.count(F.lit(1)).alias("n"))
    entries = through_file(entries.join(shown.mapInArrow(match_pages, SAME), ENTRY, "left").select(
        *ENTRY, F.coalesce("first_page", "page").alias("first_page"), F.coalesce("first_entry", "entry").alias("first_entry"), "best", "n"),
        f"{folder}/entries")
    group = ["key", "first_page", "first_entry"]
    groups = entries.groupBy(*group).agg((-F.max("best")["rank"]).alias("keep_id"), F.sum("n").alias("group_size"))
    stays = entries.select(*ENTRY, *group[1:]).join(groups, group).select(*ENTRY, "keep_id", "group_size")
    return placed.drop("shown").join(stays, ENTRY).select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"), "text_sha256", "key")


def exact_groups(docs: DataFrame, capacity: int = BUCKET_BYTES) -> DataFrame:
    """Which document of equal texts stays: doc_id, keep_id, group_size, kept, text_sha256, one row per row.

    Texts are equal when identical after deleting white space (``IGNORED``); NULL counts as empty.
    The row with the most code points in its original text stays, then the one with the smallest
    doc_id. Rows repeated with one doc_id are each reported and counted, and all marked kept.
    Other columns of ``docs`` are ignored. An empty table gives no rows.
    """
    return _indexed(docs, capacity).drop("key")


def drop_exact_copies(docs: DataFrame, capacity: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` without the rows whose text another document keeps; all columns stay as they are.

    Where several texts have one doc_id, only those that are copies go.
    """
    gone, key = unused(docs, "dropped_id"), unused(docs, "dropped_key")
    dropped = _indexed(docs, capacity).filter(~F.col("kept")).select(F.col("doc_id").alias(gone), F.col("key").alias(key))
    same = (F.col("doc_id") == F.col(gone)) & (F.xxhash64(normalised(whole_text())) == F.col(key))
    return docs.join(dropped, same, "left_anti")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_groups(read_table(spark, folder, "documents", ("doc_id", "text")))

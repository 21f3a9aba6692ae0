"""Near duplicates: texts whose weighted five-word shingles are at least 0.8 alike.

A shingle weighs more the more often a text has it and the fewer texts have it. Improved consistent
weighted sampling draws shingles so that two texts agree on a draw with just the probability that
is their weighted Jaccard similarity. Draws are joined into bands; texts that agree on a whole band
meet in a bucket. There each is first compared with one member, the bucket's hub, and real similarity
decides on a link. Linked texts form a class. Texts of one bucket that are then still in different
classes are compared with more hubs: in a bucket of up to ``HUBS`` texts that is with all others. All
buckets rank texts alike, so a large family of copies has few hubs and no need of all its pairs. What
larger buckets still hold in different classes is joined on its rarest shingles, which misses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shared import new_work_folder, read_table, through_file, unused, whole_text, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, DRAWS = 14, 4  # two texts 0.8 alike share a bucket with probability 0.9994
IDF_SHARE = 0.05  # how much rarity adds to a weight: edits are rare, and must not outweigh what copies share
SLACK = 0.01  # weights may put a pair whose plain similarity is just enough this far below
HUBS = 9
ROUNDING = 1e-6
FREQUENCY_BITS = 18
CHUNK = 1024
BLOCK_SHINGLES = 1 << 17


def word_hashes(text: Column) -> Column:
    return F.transform(words_of(text), lambda word: F.xxhash64(word))


@dataclass
class Shingles:
    """The distinct shingles of some texts, text by text: ids, how often each occurs, where texts start."""

    ids: np.ndarray
    counts: np.ndarray
    starts: np.ndarray


def shingles(words: np.ndarray, lengths: np.ndarray) -> Shingles:
    """Shingles of texts given as one array of word hashes; shorter texts have one shingle."""
    padded = np.maximum(lengths, SHINGLE_WORDS)
    ends = np.cumsum(padded)
    flat = np.zeros(ends[-1], dtype=np.uint64)
    flat[np.arange(len(words)) + np.repeat(ends - padded - (np.cumsum(lengths) - lengths), lengths)] = words.view(np.uint64)
    mixed = np.zeros(len(flat) - SHINGLE_WORDS + 1, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + flat[k:k + len(mixed)]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    per_text = padded - SHINGLE_WORDS + 1
    text = np.repeat(np.arange(len(lengths)), per_text)
    at = np.arange(len(text)) + text * (SHINGLE_WORDS - 1)
    keys = np.sort((text.astype(np.uint64) << np.uint64(44)) | (mixed[at] >> np.uint64(20)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    starts = np.searchsorted(keys[first] >> np.uint64(44), np.arange(len(lengths), dtype=np.uint64))
    return Shingles(keys[first] & np.uint64((1 << 44) - 1), np.diff(np.append(first, len(keys))), starts)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, int, Shingles]]:
    """Shingles of a batch in blocks of neighbouring texts that stay small in memory."""
    words = batch["words"]
    offsets = words.offsets.to_numpy()
    values = words.values.to_numpy(zero_copy_only=False)
    start = 0
    while start < len(words):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK_SHINGLES)))
        end = min(end, len(words))
        yield start, end, shingles(values[offsets[start]:offsets[end]], np.diff(offsets[start:end + 1]))
        start = end


def _slots(ids: np.ndarray) -> np.ndarray:
    return (ids >> np.uint64(44 - FREQUENCY_BITS)).astype(np.int64)


def shingle_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of ``texts`` the shingles of each hash slot occur, counted over all of them.

    The number of slots is fixed, so rare shingles share one and get the same small share of all
    texts at any size, while common passages stand out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
        for batch in batches:
            for _, _, found in _blocks(batch):
                total += np.bincount(_slots(found.ids), minlength=len(total))
        yield _as_chunks({i: c for i, c in enumerate(total.reshape(-1, CHUNK)) if c.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"]):
                values = counts.values.to_numpy()
                sums[chunk] = sums[chunk] + values if chunk in sums else values
        yield _as_chunks(sums)

    kind = "chunk int, counts array<long>"
    total = np.zeros((1 << FREQUENCY_BITS) // CHUNK * CHUNK, dtype=np.int64).reshape(-1, CHUNK)
    for row in texts.select("words").mapInArrow(count, kind).repartition("chunk").mapInArrow(add, kind).toArrow().to_pylist():
        total[row["chunk"]] += np.array(row["counts"])
    return total.reshape(-1)


def _as_chunks(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(chunks), pa.int32()), pa.array(list(chunks.values()), pa.list_(pa.int64()))], ["chunk", "counts"])


class Weights:
    """Shingle weights and consistent weighted draws from them."""

    def __init__(self, frequencies: np.ndarray, n_texts: int, draws: int) -> None:
        rarity = np.log(max(2, n_texts) / np.clip(frequencies, 1, max(2, n_texts))) / np.log(max(2, n_texts))
        self.idf = (1 + IDF_SHARE * rarity).astype(np.float32)
        self.draws = draws
        self.tables: list[tuple[np.ndarray, ...]] | None = None

    def of(self, found: Shingles) -> np.ndarray:
        return (1 + np.log(found.counts)) * self.idf[_slots(found.ids)]

    def _randoms(self) -> list[tuple[np.ndarray, ...]]:
        """Per draw a table of the random numbers r, c ~ Gamma(2, 1) and b ~ U(0, 1) of each shingle slot."""
        if self.tables is None:
            rng = np.random.default_rng(20)
            self.tables = [(rng.gamma(2, 1, 1 << 16).astype(np.float32), np.log(rng.gamma(2, 1, 1 << 16)).astype(np.float32),
                            rng.random(1 << 16, dtype=np.float32)) for _ in range(self.draws)]
            self.odd = rng.integers(1, 1 << 63, self.draws, dtype=np.uint64) | np.uint64(1)
        return self.tables

    def draw(self, found: Shingles) -> np.ndarray:
        """One row per text with one number per draw, equal where two texts drew the same shingle and level."""
        log_weight = np.log(self.of(found)).astype(np.float32)
        drawn = np.empty((len(found.starts), self.draws), dtype=np.uint64)
        for k, (r, log_c, b) in enumerate(self._randoms()):
            mixed = (found.ids + np.uint64(k)) * self.odd[k]
            slot = (mixed >> np.uint64(48)).astype(np.int64)
            level = np.floor(log_weight / r[slot] + b[slot])
            # The smallest log c - r (level - b + 1) wins; above 0, floats compare like their bits.
            value = np.maximum(log_c[slot] - r[slot] * (level - b[slot] + 1) + np.float32(512), np.float32(1e-3))
            name = ((mixed >> np.uint64(8)) + level.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
            drawn[:, k] = np.minimum.reduceat((value.view(np.uint32).astype(np.uint64) << np.uint64(32)) | name, found.starts)
        return drawn & np.uint64(0xFFFFFFFF)

    def similarity(self, left: Shingles, right: Shingles) -> float:
        """Weighted Jaccard similarity of two texts."""
        a, b = self.of(left), self.of(right)
        _, i, j = np.intersect1d(left.ids, right.ids, assume_unique=True, return_indices=True)
        return float(np.minimum(a[i], b[j]).sum() / (a.sum() + b.sum() - np.minimum(a[i], b[j]).sum()))


def band_keys(texts: DataFrame, weights: Weights) -> DataFrame:
    """doc_id and one bucket key per band."""
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.empty((batch.num_rows, BANDS), dtype=np.uint64)
            for start, end, block in _blocks(batch):
                drawn = shared.value.draw(block).reshape(end - start, BANDS, DRAWS)
                mixed = np.zeros((end - start, BANDS), dtype=np.uint64)
                for k in range(DRAWS):
                    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + drawn[:, :, k]
                found[start:end] = mixed
            lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, BANDS, dtype=np.int32), found.reshape(-1).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "bands"])

    return texts.select("doc_id", "words").mapInArrow(keys, "doc_id long, bands array<long>")


def verified(pairs: DataFrame, texts: DataFrame, weights: Weights, similarity: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are alike enough."""
    shared = pairs.sparkSession.sparkContext.broadcast(weights)

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["a_words"], batch["b_words"]):
                sides = [shingles(side.values.to_numpy(zero_copy_only=False), np.array([len(side)])) for side in (a, b)]
                keep.append(shared.value.similarity(*sides) >= similarity)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = [texts.select(F.col("doc_id").alias(n), F.col("text").alias(f"{n}_text")) for n in "ab"]
    return (
        pairs.join(sides[0], "a").join(sides[1], "b")
        .select("a", "b", word_hashes(F.col("a_text")).alias("a_words"), word_hashes(F.col("b_text")).alias("b_words"))
        .mapInArrow(alike, "a long, b long"))


def merge_classes(classes: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``classes`` (doc_id, class_id) after joining those that ``links`` (a, b) connect.

    Every class moves to its smallest neighbour if that is smaller, moves in a row are followed to
    their end, and links between the new classes go on to the next pass.
    """
    turn = 0
    while True:
        ends = [classes.select(F.col("doc_id").alias(n), F.col("class_id").alias(f"{n}_class")) for n in "ab"]
        between = links.join(ends[0], "a").join(ends[1], "b").filter("a_class <> b_class").select("a", "b", "a_class", "b_class")
        links = through_file(between, f"{folder}/links-{turn}")
        if links.isEmpty():
            return classes
        both = links.select("a_class", "b_class").union(links.select("b_class", "a_class"))
        moves = through_file(both.groupBy(F.col("a_class").alias("class_id")).agg(F.min("b_class").alias("to")).filter("to < class_id"),
                             f"{folder}/moves-{turn}")
        step = 0
        while True:
            further = moves.select(F.col("class_id").alias("to"), F.col("to").alias("further"))
            longer = moves.join(further, "to", "left").select("class_id", F.coalesce("further", "to").alias("to"), F.col("further").isNotNull().alias("moved"))
            longer = through_file(longer, f"{folder}/moves-{turn}-{step}")
            moves, step = longer.select("class_id", "to"), step + 1
            if longer.filter("moved").isEmpty():
                break
        classes = through_file(classes.join(moves, "class_id", "left").select("doc_id", F.coalesce("to", "class_id").alias("class_id")),
                               f"{folder}/classes-{turn}")
        links, turn = links.select("a", "b"), turn + 1


def possible_pairs(texts: DataFrame, weights: Weights, similarity: float, folder: str) -> DataFrame:
    """All pairs (a, b) of ``texts`` (doc_id, class_id, text) from different classes that can be alike enough.

    Shingles are put in one order for all texts, the rarest first. What two texts share weighs no more
    than what either has from their first common shingle on, so that shingle stands near the start of
    both, and only those starts are joined. Texts that share just a common passage do not meet.
    """
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, found in _blocks(batch):
                text = np.repeat(np.arange(end - start), np.diff(np.append(found.starts, len(found.ids))))
                order = np.lexsort((found.ids, -shared.value.idf[_slots(found.ids)], text))
                weight = shared.value.of(found).astype(float)[order]
                total = np.add.reduceat(weight, found.starts)[text]
                before = np.cumsum(weight) - weight
                left = total - (before - before[found.starts][text])
                keep = np.flatnonzero(left >= similarity * total - ROUNDING)
                rows = pa.array(start + text[keep])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(rows), batch["class_id"].take(rows), pa.array(found.ids[order][keep].view(np.int64)),
                     pa.array(left[keep]), pa.array(total[keep])], ["doc_id", "class_id", "shingle", "rest", "total"])

    hashed = texts.select("doc_id", "class_id", word_hashes(F.col("text")).alias("words"))
    rarest = through_file(hashed.mapInArrow(starts, "doc_id long, class_id long, shingle long, rest double, total double"), folder)
    a, b = rarest.alias("a"), rarest.alias("b")
    enough = F.least("a.rest", "b.rest") >= (F.col("a.total") + F.col("b.total")) * similarity / (1 + similarity) - ROUNDING
    met = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.doc_id") > F.col("b.doc_id")) & (F.col("a.class_id") != F.col("b.class_id"))
    return a.join(b, met & enough).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()


def near_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, class_id (the smallest doc_id of its class), kept and class_size, one row per row.

    Equal texts are one text from the start. NULL counts as empty, and empty texts are equal.
    Repeated rows with one doc_id share its class. A row without doc_id belongs to the class of its
    equal texts, or to none. Other columns are ignored; no rows give no rows.
    """
    folder = new_work_folder(docs.sparkSession, "near")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    hashed = texts.select("doc_id", word_hashes(F.col("text")).alias("words"))
    digests = through_file(texts.select("doc_id", F.unhex(F.md5("text")).alias("digest")), f"{folder}/digests")
    copies = through_file(
        digests.join(digests.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "digest").select("doc_id", "first_id"),
        f"{folder}/copies")
    weights = Weights(shingle_frequencies(hashed), copies.count(), BANDS * DRAWS)
    bands = through_file(band_keys(hashed, weights), f"{folder}/bands")
    firsts = copies.filter("doc_id = first_id").select("doc_id").distinct()
    members = bands.join(firsts, "doc_id").select("doc_id", F.posexplode("bands").alias("band", "key"))
    crowded = members.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("band", "key")
    members = through_file(members.join(crowded, ["band", "key"]), f"{folder}/members")
    involved = members.select("doc_id").distinct()
    met = through_file(texts.join(involved, "doc_id").dropDuplicates(["doc_id"]), f"{folder}/met")
    classes = through_file(involved.withColumn("class_id", F.col("doc_id")), f"{folder}/classes")
    for hubs in (1, HUBS):
        placed = members.join(classes, "doc_id")
        rank = Window.partitionBy("band", "key").orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = placed.withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") <= hubs).select(
            "band", "key", F.col("doc_id").alias("b"), F.col("class_id").alias("b_class"))
        pairs = placed.join(chosen, ["band", "key"]).filter("class_id <> b_class").select(
            F.greatest("doc_id", "b").alias("a"), F.least("doc_id", "b").alias("b")).distinct()
        links = through_file(verified(pairs, met, weights, similarity - SLACK), f"{folder}/links-{hubs}")
        classes = merge_classes(classes, links, f"{folder}/merge-{hubs}")
    placed = members.join(classes, "doc_id")
    unsettled = placed.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("n"), F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    unsettled = unsettled.filter((F.col("n") > HUBS) & (F.col("low") < F.col("high"))).select("band", "key")
    rest = placed.join(unsettled, ["band", "key"]).select("doc_id", "class_id").distinct()
    pairs = possible_pairs(met.join(rest, "doc_id"), weights, similarity - SLACK, f"{folder}/rarest")
    links = through_file(verified(pairs, met, weights, similarity - SLACK), f"{folder}/links-rest")
    classes = merge_classes(classes, links, f"{folder}/merge-rest")
    placed = copies.join(classes.select(F.col("doc_id").alias("first_id"), "class_id"), "first_id", "left").select(
        "doc_id", F.coalesce("class_id", "first_id").alias("class_id"))
    sizes = placed.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return placed.join(sizes.withColumnRenamed("class_id", "_class"), F.col("class_id").eqNullSafe(F.col("_class"))).select(
        "doc_id", "class_id", F.coalesce(F.col("doc_id") == F.col("class_id"), F.col("class_id").isNull()).alias("kept"), "class_size")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_groups(read_table(spark, folder, "documents", ("doc_id", "text")))


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class, that with the smallest doc_id; all columns stay as they are.

    Rows with one doc_id count as one document, which goes or stays as a whole: give different texts ids of their own.
    """
    gone = unused(docs, "dropped_id")
    dropped = near_groups(docs, similarity).filter(~F.col("kept")).select(F.col("doc_id").alias(gone))
    return docs.join(dropped, F.col("doc_id") == F.col(gone), "left_anti")

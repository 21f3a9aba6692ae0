"""Alignment of two tokenizers' tokens on the same texts, by lockstep merging.

Both token sequences of a text spell the same bytes. Where a token of each ends at the same byte, the two
are linked and the sequences can be cut: the tokens between two cuts form a group that translates one
tokenizer's output into the other's. All texts of a batch are merged at once. One vector holds every
text's two pointers; each step compares the two ends, emits the links, moves the pointer that is
behind (both on a tie) and drops the texts that are done.

Tokenizer A is the byte-level BPE of ``byte_bpe``, which sees the text after one space. Tokenizer B is a
SentencePiece model, which adds that space itself.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strata.llm.byte_bpe import codec, ranks_path
from strata.llm.numbered import block_numbers, entries, packed, slices, stored_by_block, unpacked, with_found
from strata.llm.shared import new_work_folder, read_table, whole_text

MODEL_FILE = "piece_bpe_32k.model"
BLOCKS = ("block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_links array<long>, groups_sha256 array<string>, "
          "links array<int>, values array<long>, times array<long>")
BLOCK_CHARS = 4 << 20  # characters that are aligned at once
ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>"
REPORT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def model_path(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_starts: np.ndarray, b_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (into ``a_ends`` and ``b_ends``) of the tokens that end together, in text order.

    The ends count bytes over all texts of the batch, one after another. Text i has the tokens from
    ``a_starts[i]`` to ``a_starts[i + 1]``, and likewise in B; every text has tokens.
    """
    a, b, last = a_starts[:-1].copy(), b_starts[:-1].copy(), a_starts[1:]
    a_links, b_links = [a[:0]], [b[:0]]
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        tied = a_end == b_end
        a_links.append(a[tied])
        b_links.append(b[tied])
        a += a_end <= b_end
        b += b_end <= a_end
        going = a < last
        if not going.all():
            a, b, last = a[going], b[going], last[going]
    return np.sort(np.concatenate(a_links)), np.sort(np.concatenate(b_links))


def _joined(entries: pa.Array, texts: list[np.ndarray]) -> Iterator[memoryview]:
    """For each text, the bytes of the ``entries`` at its places, one after another."""
    taken = entries.take(pa.array(np.concatenate([np.empty(0, np.int64), *texts]).astype(np.int64)))
    _, offsets, data = taken.buffers()
    starts = np.frombuffer(offsets, np.int64)[taken.offset:]
    ends = starts[np.cumsum([0, *map(len, texts)])].tolist()
    return (memoryview(data or b"").cast("B")[start:end] for start, end in zip(ends, ends[1:]))


@dataclass
class Batch:
    """The tokens of a batch of texts and their links. Texts that cannot be aligned have no tokens."""

    a: np.ndarray
    b: np.ndarray
    a_starts: np.ndarray
    b_starts: np.ndarray
    a_links: np.ndarray
    b_links: np.ndarray

    @property
    def link_starts(self) -> np.ndarray:
        """Where each text's links start, and where the last one's end."""
        return np.searchsorted(self.a_links, self.a_starts)


class Aligner:
    """Both tokenizers, with what each token spells; one per Python process."""

    def __init__(self, ranks: str, model: str) -> None:
        self.codec = codec(ranks)
        self.model = SentencePieceProcessor(model_file=model)
        self.pieces = pa.array([self._spelt(i) for i in range(self.model.get_piece_size())], pa.large_binary())
        self.piece_widths = pc.binary_length(self.pieces).to_numpy()
        # Every id in decimal digits with the mark that follows it: inside a group, and at the end of its side.
        n_a, n_b = len(self.codec.widths), len(self.pieces)
        self.marked = pa.array([f"{i}{mark}" for n, marks in ((n_a, ",|"), (n_b, ",;")) for i in range(n) for mark in marks],
                               pa.large_string())
        self.b_offset = 2 * n_a

    def _spelt(self, piece: int) -> bytes:
        text = self.model.id_to_piece(piece)
        return bytes([int(text[3:-1], 16)]) if self.model.is_byte(piece) else text.replace("▁", " ").encode()

    def align(self, texts: list[str]) -> Batch:
        a = [self.codec.encode(f" {text}") if text else np.empty(0, np.int64) for text in texts]
        b = [np.array(ids if text else [], dtype=np.int64) for text, ids in zip(texts, self.model.encode(texts, num_threads=1))]
        for i, (text, spelt) in enumerate(zip(texts, _joined(self.pieces, b))):
            if text and spelt != f" {text}".encode():
                a[i] = b[i] = a[i][:0]
        a_starts, b_starts = (np.concatenate([[0], np.cumsum([len(ids) for ids in side], dtype=np.int64)]) for side in (a, b))
        a, b = (np.concatenate([np.empty(0, np.int64), *side]).astype(np.int64) for side in (a, b))
        some = np.append(np.diff(a_starts) > 0, True)
        links = lockstep(np.cumsum(self.codec.widths[a]), np.cumsum(self.piece_widths[b]), a_starts[some], b_starts[some])
        return Batch(a, b, a_starts, b_starts, *links)

    def group_digests(self, batch: Batch) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        a_sizes, b_sizes = (np.diff(links, prepend=-1) for links in (batch.a_links, batch.b_links))
        a_marks, b_marks = 2 * batch.a, 2 * batch.b + self.b_offset
        a_marks[batch.a_links] += 1
        b_marks[batch.b_links] += 1
        written = np.empty(len(batch.a) + len(batch.b), dtype=np.int64)
        written[np.arange(len(batch.a)) + np.repeat(batch.b_links + 1 - b_sizes, a_sizes)] = a_marks
        written[np.arange(len(batch.b)) + np.repeat(batch.a_links + 1, b_sizes)] = b_marks
        texts = _joined(self.marked, np.split(written, (batch.a_starts + batch.b_starts)[1:-1]))
        return [hashlib.sha256(text[:-1]).hexdigest() if text else "" for text in texts]


@functools.lru_cache(maxsize=2)
def aligner(ranks: str, model: str) -> Aligner:
    return Aligner(ranks, model)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))


def align_texts(docs: DataFrame, ranks: str | None = None, model: str | None = None) -> DataFrame:
    """Both tokenizers' ids of every whole text, and where they can be cut.

    Columns: doc_id, a_ids, b_ids, a_cuts and b_cuts. Group i ends before token ``a_cuts[i]`` of A and
    ``b_cuts[i]`` of B. NULL and empty texts, and those that a tokenizer does not spell exactly, have empty
    arrays. ``ranks`` and ``model`` are paths that every executor can open; by default the files in
    TOKENIZER_DIR. Repeated rows are each aligned, other columns ignored, and no rows give no rows.
    """
    paths = ranks or ranks_path(), model or model_path()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, block_chars=BLOCK_CHARS)):
            found = aligner(*paths).align(part["text"].to_pylist())
            links, sides = found.link_starts, []
            for starts, values in ((found.a_starts, found.a), (found.b_starts, found.b)):
                sides.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int32())))
            for starts, cuts in ((found.a_starts, found.a_links), (found.b_starts, found.b_links)):
                within = cuts + 1 - np.repeat(starts[:-1], np.diff(links))
                sides.append(pa.ListArray.from_arrays(pa.array(links, pa.int32()), pa.array(within, pa.int32())))
            yield pa.RecordBatch.from_arrays([part["doc_id"], *sides], ["doc_id", "a_ids", "b_ids", "a_cuts", "b_cuts"])

    return _texts(docs).mapInArrow(align, ALIGNED)


def linked_blocks(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """Counts and digests of the aligned texts, with their links as numbers into each block's distinct id
    pairs (``BLOCKS``). A pair is one number: A's id above 32 bits of B's."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, part in zip(block_numbers(), (part for batch in batches for part in slices(batch, block_chars=BLOCK_CHARS))):
            both = aligner(ranks, model)
            found = both.align(part["text"].to_pylist())
            pairs, links, times = np.unique(found.a[found.a_links] << 32 | found.b[found.b_links], return_inverse=True, return_counts=True)
            yield packed(block, doc_ids=part["doc_id"], n_a=np.diff(found.a_starts), n_b=np.diff(found.b_starts),
                         n_links=np.diff(found.link_starts), groups_sha256=pa.array(both.group_digests(found), pa.string()),
                         links=links.astype(np.int32), values=pairs, times=times)

    return _texts(docs).mapInArrow(link, BLOCKS)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """How often each id pair is linked in the whole corpus, and whether no other A id is linked to its B id
    more often: pair, count, best."""
    pairs = blocks.select(F.explode(F.arrays_zip("values", "times")).alias("p"))
    counts = pairs.groupBy(F.col("p.values").alias("pair")).agg(F.sum("p.times").alias("count"))
    counts = counts.withColumn("b_id", F.col("pair").bitwiseAND(0xFFFFFFFF))
    highest = counts.groupBy(F.col("b_id").alias("of_b")).agg(F.max("count").alias("highest"))
    return counts.join(highest, F.col("b_id") == F.col("of_b")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def report_alignment(docs: DataFrame, ranks: str | None = None, model: str | None = None) -> DataFrame:
    """How well the tokens of every whole text align, one row a text (``REPORT``).

    n_best counts the links whose id pair is the corpus-wide commonest of its B id, ties included; count_sum
    adds up how often each link's pair is linked in the corpus; groups_sha256 is the digest of the groups
    (``Aligner.group_digests``). Texts without tokens in ``align_texts`` have zeros and an empty digest.
    """
    blocks = linked_blocks(docs, ranks or ranks_path(), model or model_path())
    blocks = stored_by_block(blocks, new_work_folder(docs.sparkSession, "alignment"))

    def report(block: pa.Table, pairs: pa.Table) -> pa.Table:
        links, n_links = unpacked(block, "links").to_numpy(), unpacked(block, "n_links")
        ends = np.concatenate([[0], np.cumsum(n_links.to_numpy())])
        sums = [np.concatenate([[0], np.cumsum(pairs[name].to_numpy().astype(np.int64)[links])])[ends] for name in ("best", "count")]
        return pa.table({
            "doc_id": unpacked(block, "doc_ids"), "n_a": unpacked(block, "n_a"), "n_b": unpacked(block, "n_b"), "n_groups": n_links,
            "n_links": n_links, "n_best": np.diff(sums[0]), "count_sum": np.diff(sums[1]), "groups_sha256": unpacked(block, "groups_sha256")})

    return with_found(blocks, entries(blocks, "pair").join(pair_counts(blocks), "pair").drop("pair"), report, REPORT)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How well the two tokenizers align on every document."""
    return report_alignment(read_table(spark, folder, "documents", ("doc_id", "text")))

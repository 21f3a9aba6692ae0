"""Byte-level BPE by reduction over a tree of text halves.

A text is halved until the parts are short, each part is encoded, and neighbours are joined on
the way up. Cutting a text can only disturb tokens near the cut. A join therefore re-encodes a
window around it and keeps all tokens outside. The window grows on both sides until it reaches an
edge that no cut can move: a single space between two characters that are not white space. The
split pattern always ends a match before such a space and starts the next one at it, whatever
stands further left or right, and BPE never merges across matches. Decoding concatenates the
tokens' bytes up the same kind of tree.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import read_table, whole_text

# How a text is split into the pieces that are encoded separately.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANKS_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 2048
FIRST_WINDOW = 64
EDGE = re.compile(r"(?<=\S) (?=\S)")


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


@functools.lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


class Codec:
    """Encodes and decodes with the ranks of one file; one per Python process."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.widths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for rank, token in self.tokens.items():
            self.widths[rank] = len(token)

    def leaf(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=())

    def encode(self, text: str, leaf_chars: int = LEAF_CHARS) -> np.ndarray:
        """Token ids of the whole ``text``."""
        return self._encode(text, 0, len(text), max(1, leaf_chars))

    def _encode(self, text: str, start: int, end: int, leaf_chars: int) -> np.ndarray:
        if end - start <= leaf_chars:
            return self.leaf(text[start:end])
        cut = (start + end) // 2
        return self._join(text, start, cut, end, self._encode(text, start, cut, leaf_chars),
                          self._encode(text, cut, end, leaf_chars))

    def _join(self, text: str, start: int, cut: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        reach = FIRST_WINDOW
        low = high = None
        while low is None or high is None:
            if low is None:
                a = max(start, cut - reach)
                # An edge needs one character of context on each side within its own half.
                low = max((m.start() for m in EDGE.finditer(text, a, cut)), default=start if a == start else None)
            if high is None:
                b = min(end, cut + reach)
                found = EDGE.search(text, cut + 1, b) if cut + 1 < b else None
                high = found.start() if found else end if b == end else None
            reach *= 2
        kept_left = len(left) - self._count(left[::-1], len(text[low:cut].encode()))
        kept_right = self._count(right, len(text[cut:high].encode()))
        return np.concatenate([left[:kept_left], self.leaf(text[low:high]), right[kept_right:]])

    def _count(self, ids: np.ndarray, n_bytes: int) -> int:
        """How many of the first ``ids`` make up ``n_bytes`` bytes."""
        taken = 64
        while True:
            ends = np.cumsum(self.widths[ids[:taken]])
            if not n_bytes:
                return 0
            if len(ends) == len(ids) or ends[-1] >= n_bytes:
                return int(np.searchsorted(ends, n_bytes)) + 1
            taken *= 4

    def decode(self, ids: np.ndarray, leaf_tokens: int = LEAF_CHARS) -> bytes:
        """The bytes that ``ids`` stand for."""
        if len(ids) <= leaf_tokens:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        half = len(ids) // 2
        return self.decode(ids[:half], leaf_tokens) + self.decode(ids[half:], leaf_tokens)


def encode_texts(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """doc_id and token_ids (array of int) of every whole text; NULL and empty texts have no tokens.

    ``ranks`` is the path of a rank file that every executor can open; by default the one in
    TOKENIZER_DIR. Repeated rows are each encoded; other columns are ignored.
    """
    path = ranks or ranks_path()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(path)
        for batch in batches:
            ids = pa.array([bpe.encode(text.as_py()).astype(np.int32) for text in batch["text"]], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "token_ids"])

    return _texts(docs).mapInArrow(encode, "doc_id long, token_ids array<int>")


def count_tokens(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``docs`` with n_tokens, the token count of the whole text, in place of text; NULL has none."""
    path = ranks or ranks_path()
    kept = docs.drop("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(path)
        for batch in batches:
            counts = pa.array([len(bpe.encode(text.as_py() or "")) for text in batch["text"]], pa.int64())
            yield batch.drop_columns("text").append_column("n_tokens", counts)

    return docs.mapInArrow(count, kept.withColumn("n_tokens", F.lit(0).cast("long")).schema)


def digest_round_trip(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Encode every whole text and decode the ids again, returning counts and digests only.

    Columns: doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit integers) and
    decoded_sha256 (decoded bytes). Rows as in ``encode_texts``.
    """
    path = ranks or ranks_path()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(path)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = bpe.encode(text.as_py())
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest()))
            counts, encoded, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(docs).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document."""
    return digest_round_trip(read_table(spark, folder, "documents", ("doc_id", "text")))

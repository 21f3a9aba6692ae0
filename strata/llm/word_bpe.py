"""BPE encoding and decoding through a table of distinct words.

The tokenizer never merges across white space, so the tokens of a text are those of its words, one word
after the other. Texts are split into words, each distinct word of the corpus is encoded once, and the
ids are joined back to the words' positions. For decoding, ids are joined with the vocabulary's pieces. A
word here is what stands between ASCII white space, with the marks that follow it cut off; a text
without any is one word, and the results are the same.

The words travel in parcels: one row holds all words of a block that go to the same place.
"""

from __future__ import annotations

import functools
import hashlib
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.numbered import block_numbers, entries, packed, slices, stored_by_block, unpacked, with_found
from strata.llm.shared import new_work_folder, read_table, whole_text

TOKENIZER_FILE = "word_bpe_49k.json"
# The tokenizer never merges a letter with one of these marks after it.
MARKS_AFTER_LETTERS = r"([A-Za-z])([.,;:!?%#*&$-])"
PARCELS_PER_TASK = 4
BLOCKS = "block long, doc_ids array<long>, n_words array<int>, words array<int>, values array<string>"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@functools.lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


def parcelled(words: pa.Array, n: int) -> tuple[list[str], np.ndarray]:
    """``n`` parcels of ``words``, each joined by spaces, and every word's place in the parcels' words.

    Equal words go to the parcel of the same number in every block.
    """
    texts = np.array(words.to_pylist(), dtype=object)
    numbers = np.fromiter((zlib.crc32(word.encode()) % n for word in texts), np.int64, len(texts))
    order = np.argsort(numbers, kind="stable")
    places = np.empty(len(texts), dtype=np.int32)
    places[order] = np.arange(len(texts), dtype=np.int32)
    ends = np.searchsorted(numbers[order], np.arange(n + 1)).tolist()
    in_order = texts[order].tolist()
    return [" ".join(in_order[start:end]) for start, end in zip(ends, ends[1:])], places


def word_blocks(docs: DataFrame, n_parcels: int) -> DataFrame:
    """The texts as numbers into each block's distinct words, which are dealt into parcels (``BLOCKS``)."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, part in zip(block_numbers(), (part for batch in batches for part in slices(batch))):
            words = pc.ascii_split_whitespace(pc.replace_substring_regex(part["text"], MARKS_AFTER_LETTERS, r"\1 \2"))
            flat = words.flatten()
            some = pc.not_equal(flat, "")
            kept = np.concatenate([[0], np.cumsum(some.to_numpy(zero_copy_only=False))])
            coded = flat.filter(some).dictionary_encode()
            parcels, places = parcelled(coded.dictionary, n_parcels)
            yield packed(block, doc_ids=part["doc_id"], n_words=np.diff(kept[words.offsets.to_numpy() - words.offsets[0].as_py()]).astype(np.int32),
                         words=places[coded.indices.to_numpy()], values=pa.array(parcels, pa.string()))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).mapInArrow(split, BLOCKS)


def id_type(path: str) -> np.dtype:
    """The smallest whole numbers that hold every id."""
    return np.min_scalar_type(len(pieces(path)))


def encoded(parcels: DataFrame, path: str) -> DataFrame:
    """in_block, number, counts (tokens of each word) and ids (``id_type``) of every parcel of words.

    The parcels of one number meet in one task, which encodes each distinct word once.
    """
    def encode(same: pa.Table) -> pa.Table:
        words = pc.split_pattern(same["words"].combine_chunks(), " ")
        coded = words.flatten().dictionary_encode()
        found = tokenizer(path).encode_batch_fast(coded.dictionary.to_pylist(), add_special_tokens=False)
        ids = pa.array([word.ids for word in found], pa.list_(pa.from_numpy_dtype(id_type(path)))).take(coded.indices)
        starts = words.offsets.to_numpy() - words.offsets[0].as_py()
        counts, flat, at = pc.list_value_length(ids), ids.flatten().to_numpy(), (ids.offsets.to_numpy() - ids.offsets[0].as_py())[starts].tolist()
        return pa.table({"in_block": same["in_block"], "number": same["number"], "counts": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), counts),
                         "ids": pa.array([flat[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())})

    filled = parcels.where(F.col("words") != "")
    return filled.groupBy("number").applyInArrow(encode, "in_block long, number int, counts array<int>, ids binary")


@functools.lru_cache(maxsize=2)
def pieces(path: str) -> pa.Array:
    """The vocabulary, special tokens included, by id; NULL where an id is free."""
    names = {i: piece for piece, i in tokenizer(path).get_vocab(True).items()}
    return pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())


def decoded(ids: pa.ListArray, path: str) -> pa.Array:
    """Each row's pieces, joined by spaces. The vocabulary is small, so the join by id takes place in the task."""
    starts = pa.array(ids.offsets.to_numpy() - ids.offsets[0].as_py(), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(starts, pieces(path).take(ids.flatten())), " ")


def decode_ids(coded: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id and decoded, the text that each row's ``token_ids`` stand for.

    NULL and no ids decode to an empty text. Ids outside the vocabulary are an error. Repeated rows are each decoded.
    """
    path = path or tokenizer_path()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], decoded(batch["token_ids"], path)], ["doc_id", "decoded"])

    ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array().cast("array<int>")).alias("token_ids")
    return coded.select(F.col("doc_id").cast("long").alias("doc_id"), ids).mapInArrow(decode, "doc_id long, decoded string")


def _spread(block: pa.Table, found: pa.Table, path: str) -> pa.Table:
    """doc_id and token_ids of a block's texts, from the ids of its distinct words."""
    ids = np.frombuffer(b"".join(found["ids"].to_pylist()), id_type(path)).astype(np.int32)
    word_ends = np.concatenate([[0], np.cumsum(found["counts"].combine_chunks().flatten().to_numpy())])
    text_ends = np.concatenate([[0], np.cumsum(unpacked(block, "n_words").to_numpy())])
    taken = pa.ListArray.from_arrays(pa.array(word_ends, pa.int32()), pa.array(ids)).take(unpacked(block, "words"))
    offsets = taken.offsets.to_numpy() - taken.offsets[0].as_py()
    return pa.table({"doc_id": unpacked(block, "doc_ids"),
                     "token_ids": pa.ListArray.from_arrays(pa.array(offsets[text_ends], pa.int32()), taken.flatten())})


def _digests(texts: pa.Table, path: str) -> pa.Table:
    ids = texts["token_ids"].combine_chunks()
    numbers, ends = ids.flatten().to_numpy().astype("<u4"), (ids.offsets.to_numpy() - ids.offsets[0].as_py()).tolist()
    return pa.table({
        "doc_id": texts["doc_id"], "n_tokens": pc.cast(pc.list_value_length(ids), pa.int64()),
        "ids_sha256": [hashlib.sha256(numbers[a:b]).hexdigest() for a, b in zip(ends, ends[1:])],
        "decoded_sha256": [hashlib.sha256(text.as_buffer()).hexdigest() for text in decoded(ids, path)]})


def _coded(docs: DataFrame, path: str, finish: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    spark = docs.sparkSession
    n_parcels = PARCELS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored_by_block(word_blocks(docs, n_parcels), new_work_folder(spark, "words"))
    return with_found(blocks, encoded(entries(blocks, "words"), path), lambda block, found: finish(_spread(block, found, path)), schema)


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id and token_ids (array of int) of every whole text.

    ``path`` names a tokenizer file that every executor can open; by default the one in TOKENIZER_DIR. The ids are those
    that the tokenizer itself gives without adding special tokens; special tokens that a text spells out count. NULL and
    empty texts have none. Repeated rows are each encoded, other columns ignored, and no rows give no rows.
    """
    return _coded(docs, path or tokenizer_path(), lambda texts: texts, "doc_id long, token_ids array<int>")


def digest_round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode every whole text and decode the ids again, returning counts and digests only.

    Columns: doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit integers) and decoded_sha256 (decoded
    text in UTF-8). Rows as in ``encode_texts``.
    """
    path = path or tokenizer_path()
    return _coded(docs, path, lambda texts: _digests(texts, path), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document."""
    return digest_round_trip(read_table(spark, folder, "documents", ("doc_id", "text")))

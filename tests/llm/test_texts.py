"""Encoding, fingerprints, exact and near copies, against plain Python on small invented texts."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import byte_bpe, exact_dedup, near_dedup, toxicity, winnowing
from strata.llm.shared import words_of

SCHEMA = "doc_id long, text string, leaf string, n_bytes int"
ODD = [None, "", " ", "a", "a", "  a\n", "é😀 中文", "word " * 3000, "x" * 20_000]


def frame(spark, texts):
    """Documents with extra columns that are named like ones the operators use."""
    return spark.createDataFrame([(i, t, "other", 7) for i, t in enumerate(texts)], SCHEMA)


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_tree_encoding_equals_encoding_at_once():
    codec, rng = byte_bpe.codec(byte_bpe.ranks_path()), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("ab 's'll  \n\t.,12é中ñ'  r😀") for _ in range(rng.randrange(60)))
        ids = codec.encode(text, rng.choice([1, 2, 3, 7]))
        assert ids.tolist() == codec.encoding.encode_ordinary(text)
        assert codec.decode(ids, 2) == text.encode()


def test_digests_of_odd_texts(spark):
    got = {r["doc_id"]: r for r in byte_bpe.digest_round_trip(frame(spark, ODD)).collect()}
    assert len(got) == len(ODD)
    for i, text in enumerate(ODD):
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.digest_round_trip(frame(spark, [])).count() == 0


def test_marks_are_the_rightmost_minima_of_all_windows(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    docs = frame(spark, texts)
    runs = {r["doc_id"]: r["runs"] for r in docs.select("doc_id", winnowing._runs(F.col("text"), 3).alias("runs")).collect()}
    for row in winnowing.fingerprints(docs, 3, 4).collect():
        numbers = runs[row["doc_id"]]
        expected = sorted({min(range(i, min(i + 4, len(numbers))), key=lambda j: (numbers[j] >> 31, -j)) for i in range(len(numbers))})
        assert [m["position"] for m in row["marks"]] == expected


def test_fingerprints_of_odd_texts(spark):
    marks = [r["marks"] for r in winnowing.fingerprints(frame(spark, ODD)).orderBy("doc_id").collect()]
    assert marks[0] == marks[1] == [] and marks[3] == marks[4] and marks[8]


def test_directory_splits_until_buckets_fit():
    loads = np.array([5, 0, 0, 1, 90, 1, 1, 1])
    buckets = sorted(exact_dedup.grow_directory(loads, 10))
    assert buckets == [(0, 4, 1), (4, 1, 9), (5, 1, 1), (6, 2, 1)]


@pytest.mark.parametrize("capacity", [64, 1 << 20])
def test_exact_groups_equal_plain_grouping(spark, capacity):
    rng = random.Random(3)
    texts = ODD + [" ".join(words(rng, 2)) for _ in range(30)] + [rng.choice(["one text", "one  text\t", "onetext"]) for _ in range(60)]
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    got = exact_dedup.exact_groups(frame(spark, texts), capacity).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in got} == expected
    kept = exact_dedup.drop_exact_copies(frame(spark, texts), capacity)
    assert kept.columns == ["doc_id", "text", "leaf", "n_bytes"]
    assert {r["doc_id"] for r in kept.collect()} == {i for i, e in expected.items() if e[2]}


def test_draws_agree_as_often_as_texts_are_alike():
    rng = np.random.default_rng(3)
    left = rng.integers(-2**62, 2**62, 300)
    right = left.copy()
    right[100:110] = rng.integers(0, 2**62, 10)
    weights = near_dedup.Weights(np.zeros(1 << near_dedup.FREQUENCY_BITS, dtype=np.int64), 1000, 2000)
    drawn = weights.draw(near_dedup.shingles(np.concatenate([left, right]), np.array([300, 300])))
    real = weights.similarity(*(near_dedup.shingles(side, np.array([300])) for side in (left, right)))
    assert abs((drawn[0] == drawn[1]).mean() - real) < 0.04


def test_near_copies_share_a_class_and_others_do_not(spark):
    rng = random.Random(4)
    originals = [words(rng, 200) for _ in range(20)]
    edited = [[*o[:100], "changed", *o[101:]] for o in originals[:10]]
    texts = [" ".join(t) for t in originals + edited] + ODD
    classes = {r["doc_id"]: r["class_id"] for r in near_dedup.near_groups(frame(spark, texts)).collect()}
    assert len(classes) == len(texts)
    assert [classes[i] for i in range(30)] == [*range(20), *range(10)]
    assert classes[30] == classes[31] and classes[33] == classes[34]
    assert near_dedup.near_groups(frame(spark, [])).count() == 0


def test_rarest_shingles_find_every_pair_that_is_alike(spark):
    rng = random.Random(5)
    passage, base = words(rng, 120), words(rng, 60)
    texts = [passage + words(rng, 60) for _ in range(30)]
    texts += [passage + [w if rng.random() > 0.03 else "edited" for w in base] for _ in range(30)]
    docs = frame(spark, [" ".join(t) for t in texts]).withColumn("class_id", F.col("doc_id"))
    hashed = docs.select("doc_id", near_dedup.word_hashes(F.col("text")).alias("words")).orderBy("doc_id")
    weights = near_dedup.Weights(near_dedup.shingle_frequencies(hashed), len(texts), 1)
    sets = [near_dedup.shingles(np.array(r["words"]), np.array([len(r["words"])])) for r in hashed.collect()]
    alike = {(a, b) for a in range(60) for b in range(a) if weights.similarity(sets[a], sets[b]) >= 0.8}
    folder = near_dedup.new_work_folder(spark, "rarest")
    found = {(r["a"], r["b"]) for r in near_dedup.possible_pairs(docs, weights, 0.8, f"{folder}/rows").collect()}
    assert alike and alike <= found and all(a >= 30 and b >= 30 for a, b in found)


def test_copies_in_scripts_without_spaces_are_near(spark):
    # Made-up strings of Chinese and Thai characters; every second one has a single character changed.
    rng, texts = random.Random(9), []
    for first, n in ((0x4E00, 3000), (0x0E01, 40)) * 4:
        text = "".join(chr(first + rng.randrange(n)) for _ in range(600))
        texts += [text, f"{text[:300]}b{text[301:]}"]
    docs = frame(spark, texts)
    classes = {r["doc_id"]: r["class_id"] for r in near_dedup.near_groups(docs).collect()}
    assert classes == {i: i - i % 2 for i in range(len(texts))}
    marked = docs.groupBy(F.floor(F.col("doc_id") / 2)).agg(F.min_by("text", "doc_id").alias("a"), F.max_by("text", "doc_id").alias("b"))
    assert marked.select(F.min(winnowing.likeness(winnowing.marks(F.col("a")), winnowing.marks(F.col("b"))))).first()[0] > 0.9


def test_words_of_mixed_scripts(spark):
    texts = ["a  b\tc", "中文 ab字。x", "", " a"]
    got = [r["w"] for r in frame(spark, texts).orderBy("doc_id").select(words_of(F.col("text")).alias("w")).collect()]
    assert got == [["a", "b", "c"], ["中", "文", "ab", "字", "。x"], [""], ["", "a"]]


def test_columns_named_like_the_operators_own_stay(spark):
    docs = frame(spark, ["one text", "one text", "other"]).withColumnRenamed("leaf", "_dropped")
    for kept in (near_dedup.drop_near_copies(docs), exact_dedup.drop_exact_copies(docs)):
        assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {0, 2}


def test_near_copies_without_doc_id_stay(spark):
    docs = spark.createDataFrame([(None, "one text"), (None, "another text"), (3, "one text")], "doc_id long, text string")
    got = near_dedup.near_groups(docs).collect()
    assert sorted((str(r["doc_id"]), str(r["class_id"])) for r in got) == [("3", "3"), ("None", "3"), ("None", "None")]
    assert near_dedup.drop_near_copies(docs).count() == 3


def test_texts_with_one_hash_stay_apart_on_and_across_pages():
    place = {"bucket": 0, "key": 5, "pages": 2, "n_chars": 1}
    rows = [place | {"page": page, "doc_id": i, "text": text} for i, (page, text) in enumerate(
        [(0, b"a"), (0, b"b"), (0, b"a"), (1, b"b"), (1, b"c"), (1, b"a")])]
    placed = pa.Table.from_batches(exact_dedup.chain_collisions(iter([pa.RecordBatch.from_pylist(rows[:2]), pa.RecordBatch.from_pylist(rows[2:])])))
    assert placed["entry"].to_pylist() == [0, 1, 0, 0, 1, 2]
    shown = placed.filter(placed["shown"].is_valid())
    first = pa.Table.from_batches(exact_dedup.match_pages(iter(shown.to_batches()))).to_pylist()
    names = {(r["page"], r["entry"]): (r["first_page"], r["first_entry"]) for r in first}
    assert names == {(0, 0): (0, 0), (0, 1): (0, 1), (1, 0): (0, 1), (1, 1): (1, 1), (1, 2): (0, 0)}


def test_words_keep_their_combining_marks_in_both_patterns(spark):
    text = "हिन्दी भाषा, e\u0301te\u0301 naïve_x 中文 42!"
    cut = spark.createDataFrame([(text,)], "text string").select(F.regexp_extract_all("text", F.lit(toxicity.SQL_WORD), F.lit(0))).first()[0]
    assert cut == toxicity.WORD.findall(text) and cut[:2] == ["हिन्दी", "भाषा"]


def test_no_text_is_lost_under_repeated_ids_or_clashing_names(spark):
    rng = random.Random(9)
    one, two, three = (" ".join(words(rng, 50)) for _ in range(3))
    rows = [(1, one, 0, 0, 0), (2, one, 0, 0, 0), (2, two, 0, 0, 0), (3, three, 0, 0, 0), (3, three, 0, 0, 0), (4, one, 0, 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped_id int, dropped_key int, _dropped int")
    exact = exact_dedup.drop_exact_copies(docs)
    assert exact.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in exact.collect()) == sorted([(1, one), (2, two), (3, three), (3, three)])
    near = near_dedup.drop_near_copies(docs.filter(F.col("text") != two))
    assert near.columns == docs.columns and sorted(r["doc_id"] for r in near.collect()) == [1, 3, 3]

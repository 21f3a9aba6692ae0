"""Word-table BPE and token alignment against the tokenizer libraries on small invented texts."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import byte_bpe, token_alignment, word_bpe

# Odd texts made up for the test: special tokens spelt out, white space of several scripts, combining marks.
ODD = [None, "", " ", "\t\n", "a", "a", " Don't  stop, they'LL\tgo. ", "x<|endoftext|>Y <|ENDOFTEXT|>", "　中文 文字 x y", "　",
       "é ́e Å İSTANBUL ΣΑΣ", "a\x1cb\x85c\x00d", "é😀 1234 ½ ٣٤", "word " * 3000, "x" * 20_000, "Straße ﬁ Ǆ"]


def frame(spark, texts):
    """Documents with repeated ids, and with extra columns that are named like ones the operators use."""
    return spark.createDataFrame([(i // 2, t, i, "other") for i, t in enumerate(texts)], "doc_id long, text string, words int, block string")


def test_word_table_codes_texts_as_the_library_does(spark):
    library = word_bpe.tokenizer(word_bpe.tokenizer_path())
    expected = [(i // 2, library.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(ODD)]
    coded = word_bpe.encode_texts(frame(spark, ODD))
    assert sorted(map(tuple, coded.collect())) == sorted(expected)
    decoded = sorted((i, library.decode(ids, skip_special_tokens=False)) for i, ids in expected)
    assert sorted(map(tuple, word_bpe.decode_ids(coded).collect())) == decoded
    digests = [(i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()) for i, ids in expected]
    assert sorted(map(tuple, word_bpe.digest_round_trip(frame(spark, ODD)).collect())) == sorted(digests)


def test_missing_ids_decode_to_nothing(spark):
    coded = spark.createDataFrame([(1, None), (None, [])], "doc_id int, token_ids array<long>")
    assert [r["decoded"] for r in word_bpe.decode_ids(coded).collect()] == ["", ""]


def test_no_texts_have_no_tokens(spark):
    assert word_bpe.encode_texts(frame(spark, ODD).where(F.lit(False))).count() == 0


def plain_alignment(texts):
    """Groups of each text as lists of (A ids, B ids), from the sets of byte offsets where tokens end."""
    both, out = token_alignment.aligner(byte_bpe.ranks_path(), token_alignment.model_path()), []
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    for text in texts:
        a = library.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = both.model.encode(text) if text else []
        a_ends = list(accumulate(len(both.codec.tokens[i]) for i in a))
        b_ends = list(accumulate(len(both.pieces[i].as_py()) for i in b))
        if b"".join(both.pieces[i].as_py() for i in b) != f" {text}".encode():
            a = b = a_ends = b_ends = []
        cuts = sorted({*a_ends} & {*b_ends})
        out.append([([i for i, e in zip(a, a_ends) if lo < e <= hi], [i for i, e in zip(b, b_ends) if lo < e <= hi])
                    for lo, hi in zip([0, *cuts], cuts)])
    return out


def test_lockstep_alignment_equals_shared_token_ends(spark):
    rng = random.Random(6)
    texts = [*ODD, "▁a", "<s>x</s> <0x0A>\n\n  y", *[" ".join(rng.choice(["tokenizer", "Äpfel", "12,345", "don't", "中文", "a"]) for _ in range(rng.randrange(40)))
                                              for _ in range(60)]]
    expected = plain_alignment(texts)
    counts = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    rows = []
    for i, groups in enumerate(expected):
        links = [(counts[a[-1], b[-1]], highest[b[-1]]) for a, b in groups]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        rows.append((i // 2, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups),
                     sum(n == top for n, top in links), sum(n for n, _ in links), text and hashlib.sha256(text.encode()).hexdigest()))
    assert sum(not r[1] for r in rows) < 20 and rows[len(ODD)][1] == 0
    assert sorted(map(tuple, token_alignment.report_alignment(frame(spark, texts)).collect())) == sorted(rows)
    cut = []
    for r in token_alignment.align_texts(frame(spark, texts)).collect():
        spans = zip([0, *r["a_cuts"]], r["a_cuts"], [0, *r["b_cuts"]], r["b_cuts"])
        cut.append((r["doc_id"], [(r["a_ids"][a:b], r["b_ids"][c:d]) for a, b, c, d in spans]))
    assert sorted(cut) == sorted((i // 2, groups) for i, groups in enumerate(expected))


def test_no_texts_have_no_alignment(spark):
    none = frame(spark, ODD).where(F.lit(False))
    assert token_alignment.report_alignment(none).count() == token_alignment.align_texts(none).count() == 0

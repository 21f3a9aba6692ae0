"""Toxicity, personal data, secrets, URLs, mixing and chat trees on small made-up rows."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from strata.llm import chat_tree, mixing, personal_data, secrets, toxicity, url_filter
from strata.llm.located import touched

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def best_first(scores, start=0, end=None):
    """Maximal segments by definition: the best one, then those left and right of it."""
    end = len(scores) if end is None else end
    sums = [(sum(scores[i:j]), i - j, i, j) for i in range(start, end) for j in range(i + 1, end + 1)]
    if not sums or max(sums)[0] <= 0:
        return []
    _, _, i, j = max(sums)
    return [*best_first(scores, start, i), (i, j), *best_first(scores, j, end)]


def test_maximal_segments_equal_their_definition():
    rng = random.Random(5)
    for _ in range(500):
        scores = [rng.uniform(-3, 3) for _ in range(rng.randrange(12))]
        assert [(a, b) for a, b, _ in toxicity.maximal_segments(scores)] == best_first(scores)


def test_toxicity_of_unlabelled_texts(spark):
    rng = random.Random(6)
    # Invented insults among invented words.
    texts = [" ".join(rng.choice(["grumbo", "snarfle"]) if i % 4 == 0 and rng.random() < 0.2 else f"w{rng.randrange(80)}" for _ in range(60)) for i in range(240)]
    toxic = [int(bool(re.search("grumbo|snarfle", t))) for t in texts]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i < 160] + [(5000, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    rows = {r["doc_id"]: r for r in toxicity.score_documents(docs, model).collect()}
    assert len(rows) == 242
    right = sum((rows[i]["score"] >= toxicity.TOXIC_FROM) == bool(toxic[i]) for i in range(160, 240))
    assert right >= 76 and rows[900]["score"] == rows[901]["score"] < 0.5
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r["score"] < toxicity.TOXIC_FROM for r in rows.values())


def test_scores_keep_the_real_share_of_toxic_texts(spark):
    # Invented words that say nothing about the label, so every text is toxic with probability 0.1.
    rng = random.Random(9)
    docs = spark.createDataFrame([(i, " ".join(f"w{rng.randrange(20)}" for _ in range(10))) for i in range(2000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(2000)], "doc_id long, toxic int")
    for sample_rows in (4000, 400):
        assert 0.05 < toxicity.fit(docs, labels, sample_rows).score(0.0) < 0.2


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                found.append((m.start(), order, m.end(), kind))
    return sorted(found)


def test_personal_data_equals_plain_search(spark):
    rng = random.Random(7)
    # Made-up numbers and addresses, cut and joined at random.
    parts = ["1", "25", ".", "@", "a", "-", " ", "+", "(", "_", "é", "4111 1111 1111 1111", "x@y.co", "+1 (234) 567-8901", "10.0.0.1", "😀"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(20))) for _ in range(1500)] + [None, "1" * 50_000, "a" * 50_000 + "@"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find_personal_data(docs).collect():
        assert [tuple(s) for s in row["base"]] == plain_spans(texts[row["doc_id"]] or "")


def test_forest_keeps_assigned_keys_and_drops_numbers(spark):
    rng = random.Random(8)
    # Random strings that look like keys, and plain numbers.
    texts = [f'text token = "{rng.getrandbits(160):040x}" text' if i % 2 else f"text {10**15 + rng.getrandbits(40)} text" for i in range(200)] + [None, "none"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.candidates(docs)
    labelled = found.withColumn("is_secret", (found["doc_id"] % 2).cast("int")).filter("doc_id < 100")
    rows = secrets.find_secrets(docs, labelled).collect()
    assert len(rows) == 200 and all(r["is_secret"] == r["doc_id"] % 2 for r in rows)
    assert {r["is_secret"] for r in secrets.find_secrets(docs, labelled.filter("false")).collect()} == {1}


def test_values_assigned_to_key_words_are_candidates(spark):
    # Made-up credentials.
    texts = {
        'password = "p4ss!word" x': ["p4ss!word"], "DB_PASSWORD=hunter; next": ["hunter"], "pwd: \u00e9t\u00e9!": ["\u00e9t\u00e9!"],
        '{"token":"a b\\"c","user":"me"}': ['a b\\"c'], "?token=abc&user=me": ["abc"], "secret => 'x'": ["x"], "key='open": ["open"],
        '{"key":12,"n":3}': ["12"], "password == \"a'b\"": ["a'b"], "a key word, a token": [], "user = me": [], "password = ": [],
        "token = 0123456789abcdef01. Then 0123456789abcdef02": ["0123456789abcdef01", "0123456789abcdef02"],
        "auth: " + "\u6587" * 50_000: ["\u6587" * 50_000]}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: [] for i in range(len(texts))}
    for r in secrets.candidates(docs).orderBy("doc_id", "start").collect():
        assert list(texts)[r["doc_id"]][r["start"]:r["end"]] == r["match"]
        found[r["doc_id"]].append(r["match"])
    assert list(found.values()) == list(texts.values())


def test_names_split_into_their_most_likely_words():
    assert url_filter.split_name("bestshoesxq", {"best": 50, "shoes": 40, "be": 30, "shoe": 5}, 1000)[:2] == ["best", "shoes"]


def test_longest_rule_decides(spark):
    urls = ["http://WWW.Example.com/en/1", "https://m.example.com/en/?q", "http://a.net/es/x#y", "http://a.net/de/", "example.com/en/", None, "http://b.com"]
    pages = spark.createDataFrame([(i, u, "<p>example words</p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in url_filter.judge_pages(pages).collect()}
    assert [rows[i]["rule"] for i in range(7)] == ["www.example.com/en/", "example.com/en/", "net/es/", None, None, None, None]
    assert [rows[i]["verdict"] for i in range(3)] == ["allow", "block", "block"] and all(r["verdict"] for r in rows.values())
    assert (rows[1]["host"], rows[1]["path"], rows[5]["host"], rows[6]["path"]) == ("m.example.com", "/en/", "", "")


def test_shortages_go_to_siblings_first():
    supply = {("a", "x", "1"): 10, ("a", "x", "2"): 1000, ("b", "y", "1"): 1000}
    budgets = mixing.leaf_budgets(supply, mixing.Mixture(tokens=400, max_epochs=1))
    assert budgets == {("a", "x", "1"): 10, ("a", "x", "2"): 190, ("b", "y", "1"): 200}
    budgets = mixing.leaf_budgets({**supply, ("a", "x", "2"): 50}, mixing.Mixture(tokens=400, max_epochs=1))
    assert budgets == {("a", "x", "1"): 10, ("a", "x", "2"): 50, ("b", "y", "1"): 340}


def test_only_stated_weights_cut_sources_back():
    supply = {("article", "en", "large"): 9000, ("article", "en", "small"): 1000}
    assert {leaf: round(b) for leaf, b in mixing.leaf_budgets(supply, mixing.PRODUCTION).items()} == supply
    # English has a weight of 3 beside two languages that count as 2 together.
    budgets = mixing.leaf_budgets({**supply, ("article", "de", "a"): 6000, ("article", "fr", "a"): 2000}, mixing.PRODUCTION)
    assert {leaf: round(b) for leaf, b in budgets.items()} == {
        ("article", "en", "large"): 9720, ("article", "en", "small"): 1080, ("article", "de", "a"): 5400, ("article", "fr", "a"): 1800}


def test_mixture_takes_about_its_budget(spark):
    rows = [(i, "w " * 9 + "w", "en", "big" if i % 4 else None) for i in range(2000)] + [(5000, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    taken = mixing.mix(docs, mixing.Mixture(tokens=9000)).groupBy("source").count().collect()
    counts = {r["source"]: r["count"] for r in taken}
    assert abs(counts["big"] - 450) <= 2 and abs(counts[None] - 451) <= 2
    assert mixing.mix(docs.filter("false")).count() == 0


def test_texts_without_spaces_count_in_full(spark):
    rows = [(i, "\u6587\u5b57" * 50 if i % 2 else "w " * 9 + "w", "en", "dense" if i % 2 else "spaced") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    counts = {r["source"]: r["count"] for r in mixing.mix(docs, mixing.Mixture(tokens=2000)).groupBy("source").count().collect()}
    assert counts["spaced"] == 100 and counts["dense"] <= 20


@pytest.mark.parametrize("text", ["</turn>", "<turn>", r"<\turn>", r"\<\\/turn> <", "a\\", "<turn>user\nhi</turn>\n"])
def test_markup_in_texts_can_be_undone(text):
    assert chat_tree.unescape(chat_tree.escape(text)) == text and chat_tree.unescape_role(chat_tree.escape_role(text)) == text
    assert not re.search("</?turn>", chat_tree.escape(text))


def test_shared_turns_are_written_once(spark):
    # Made-up chat turns.
    turns = [(1, 0, "user", "hello"), (1, 1, "assistant", "yes"), (2, 0, "user", "hello"), (2, 1, "assistant", "no </turn>"), (3, 0, None, None)]
    paths = chat_tree.conversation_paths(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    rows = [r for r in chat_tree.format_conversations(paths).collect() if len(r["leaves"]) == 2]
    assert len(rows) == 1 and len(rows[0]["nodes"]) == 3
    first, second = (rows[0]["nodes"][leaf["node"]] for leaf in rows[0]["leaves"])
    assert [tuple(s) for s in first["ancestors"]] == [tuple(s) for s in second["ancestors"]]
    assert rows[0]["position_ids"][first["start"]] == rows[0]["position_ids"][second["start"]] == first["ancestors"][0]["end"]
    digests = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in chat_tree.conversation_digests(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert digests == {1: (2, 3), 2: (2, 10), 3: (1, 0)}


def test_long_shared_turns_are_written_once(spark):
    # Made-up chat turns.
    turns = [t for i in range(5) for t in ((i, 0, "user", "word " * 100), (i, 1, "assistant", f"answer {i}"))]
    paths = chat_tree.conversation_paths(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    rows = chat_tree.format_conversations(paths, sequence_tokens=80).collect()
    assert len(rows) == 1 and len(rows[0]["leaves"]) == 5 and len(rows[0]["nodes"]) == 6


def test_a_text_with_very_many_matches_takes_seconds(spark):
    text = " ".join(f"é10.0.{i % 200}.{i % 250} +49 30 1234{i % 1000:04d}" for i in range(50_000))
    began = time.monotonic()
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    ips, phones = ([(s["start"], s["end"]) for s in row["base"] if s["kind"] == kind] for kind in ("ip", "phone"))
    assert ips == [m.span() for m in re.finditer(r"10\.[0-9.]+", text)]
    assert phones == [m.span() for m in re.finditer(r"\+49 30 [0-9]+", text)]
    assert time.monotonic() - began < 120


def test_touched_spans_equal_comparing_all(spark):
    rng = random.Random(10)
    for _ in range(20):
        places = sorted(rng.sample(range(100), 2 * rng.randrange(1, 10)))
        spans = list(zip(places[::2], places[1::2]))
        others = [(a, a + rng.randrange(1, 9)) for a in (rng.randrange(100) for _ in range(rng.randrange(5)))]
        kind = "array<struct<start:int,end:int>>"
        row = spark.createDataFrame([(spans, others)], f"spans {kind}, others {kind}")
        expected = [any(a < end and start < b for a, b in others) for start, end in spans]
        assert row.select(touched(F.col("spans"), F.col("others"))).first()[0] == expected

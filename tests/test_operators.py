"""Operators against brute-force versions on small made-up rows."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions import documents as D
from strata.operators.first_wins import first_per_key
from strata.operators.gaps import neighbour_gaps
from strata.operators.guards import require_not_null
from strata.operators.pivot import pivot_counts
from strata.operators.surrogate import with_link_ids
from strata.operators.validation import classify


def _plain_gaps(spark, rows, descending):
    df = spark.createDataFrame(rows, "k string, v long")
    order = [F.col("v").desc() if descending else F.col("v").asc(), F.col("k")]
    w = Window.orderBy(*order)
    if descending:
        nxt, prv = F.col("v") - F.lead("v").over(w), F.lag("v").over(w) - F.col("v")
    else:
        nxt, prv = F.lead("v").over(w) - F.col("v"), F.col("v") - F.lag("v").over(w)
    return [tuple(r) for r in df.select("k", "v", nxt.alias("n"), prv.alias("p")).orderBy(*order).collect()]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=25), st.booleans())
def test_gaps_equal_plain_window(spark, values, descending):
    rows = [(f"k{i:02d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = [tuple(r) for r in neighbour_gaps(df, "k", "v", descending).collect()]
    assert got == _plain_gaps(spark, rows, descending)


def test_link_ids_are_dense_and_continue(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("x", F.col("id") % 3)
    ids = sorted(r["link_id"] for r in with_link_ids(df, start=41).collect())
    assert ids == list(range(42, 1042))
    assert with_link_ids(df.limit(0), start=5).count() == 0


def test_pivot_fills_zero_and_keeps_unmatched_keys(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, "y"), ("a", 2, None), ("b", None, None), ("c", 9, "z")],
        "k string, e long, who string",
    )
    got = {r["k"]: (r["p1"], r["p2"]) for r in pivot_counts(df, "k", "e", "who", [1, 2], ["p1", "p2"]).collect()}
    assert got == {"a": (2, 0), "b": (0, 0), "c": (0, 0)}


def test_not_null_guard_fails_the_write(spark, tmp_path):
    df = spark.createDataFrame([("a",), (None,)], "name string")
    with pytest.raises(PySparkException):
        require_not_null(df, ["name"], "t").write.parquet(str(tmp_path / "out"))
    assert require_not_null(df.where("name is not null"), ["name"], "t").count() == 1


def test_first_per_key_takes_smallest_order(spark):
    df = spark.createDataFrame([(1, 5, "late"), (1, 2, "early"), (2, 3, "only"), (1, 2, "early")], "k long, o long, v string")
    got = {r["k"]: (r["o"], r["v"]) for r in first_per_key(df, ["k"], "o", ["v"]).collect()}
    assert got == {1: (2, "early"), 2: (3, "only")}


# Made-up fetch bodies for the checks, one per outcome.
BODIES = [
    (1, None, "no_body"),
    (2, '{"id": 1, "name": "x", "k": [1', "unparseable"),
    (3, "[1, 2]", "unparseable"),
    (4, '{"id": 1, "k": []}', "missing_key"),
    (5, '{"id": 1, "name": null, "k": []}', "null_value"),
    (6, '{"id": 1, "name": "x", "k": null}', None),
    (7, ' \n{"id": 2, "name": "y", "k": [], "extra": 1}', None),
]


def test_rejection_reasons_in_order(spark):
    df = spark.createDataFrame([(i, b) for i, b, _ in BODIES], "fetch_id long, body string")
    got = {r["fetch_id"]: r["reason"] for r in classify(df, ("id", "name", "k"), ("id", "name")).collect()}
    assert got == {i: reason for i, _, reason in BODIES}


def test_keep_keys_prunes_and_is_idempotent(spark):
    body = {"id": 1, "name": "x", "k": None, "page": 2, "drop": {"deep": [1, 2]}}
    df = spark.createDataFrame([(json.dumps(body),)], "body string").select(D.parse_body(F.col("body")).alias("v"))
    once = df.select(D.keep_keys(F.col("v"), ("id", "name", "k"), ("page",)).alias("v"))
    twice = once.select(D.keep_keys(F.col("v"), ("id", "name", "k"), ("page",)).alias("v"))
    a = json.loads(once.select(F.to_json("v")).first()[0])
    b = json.loads(twice.select(F.to_json("v")).first()[0])
    assert a == {"id": 1, "name": "x", "k": None, "page": 2}
    assert a == b


def _history_doc(n):
    return {
        "id": 1, "name": "e",
        "categories": [{"category": {"name": "now"}}],
        "past_categories": [{"era": {"name": f"e{i}"}, "categories": [{"category": {"name": f"c{i}"}}]} for i in range(n)],
    }


@pytest.mark.parametrize("n", [0, 1, 3])
def test_rotation_laws(spark, n):
    keys = ("id", "name", "categories", "past_categories")
    doc = _history_doc(n)
    df = spark.createDataFrame([(json.dumps(doc),)], "body string").select(D.parse_body(F.col("body")).alias("v"))
    once = json.loads(df.select(F.to_json(D.rotate_history(F.col("v"), keys))).first()[0])
    assert [h["era"] for h in once["past_categories"]] == [h["era"] for h in doc["past_categories"]]
    if n:
        assert once["categories"] == doc["past_categories"][0]["categories"]
        assert once["past_categories"][-1]["categories"] == doc["categories"]
    else:
        assert once == doc
    rotated = df
    for _ in range(n + 1):
        rotated = rotated.select(D.rotate_history(F.col("v"), keys).alias("v"))
    assert json.loads(rotated.select(F.to_json("v")).first()[0]) == doc


def test_stat_profile_against_exact_values(spark):
    import statistics

    values = [5, 1, 9, None, 3, 3, 7, 11, None, 2]
    df = spark.createDataFrame([("s", v) for v in values] + [("t", None)], "stat string, value long")
    from strata.plans.quality import stat_profile

    got = {r["stat"]: r for r in stat_profile(df).collect()}
    present = sorted(v for v in values if v is not None)
    s = got["s"]
    assert (s["values"], s["nulls"], s["min_value"], s["max_value"]) == (len(present), 2, 1, 11)
    assert abs(s["mean_value"] - statistics.mean(present)) < 1e-9
    middle = len(present) // 2
    assert any(abs(i - middle) <= 1 for i, v in enumerate(present) if v == s["median"])
    assert (got["t"]["values"], got["t"]["nulls"], got["t"]["median"]) == (0, 1, None)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["x", "y", None]), max_size=4), min_size=1, max_size=6))
def test_flatten_rows_equal_sum_of_array_sizes(spark, member_lists):
    from strata.operators.flatten import normalize
    from strata.plans.specs import TABLES

    # Made-up category documents; a member without an entity gives a NULL entity row.
    docs = [
        json.dumps({"id": i, "name": f"c{i}", "members": [({"entity": {"name": m}} if m else {}) for m in members]})
        for i, members in enumerate(member_lists)
    ]
    df = spark.createDataFrame([(d, 0) for d in docs], "body string, page long").select(
        D.parse_body(F.col("body")).alias("document"), "page")
    rows = normalize(df, TABLES["category_members"]).collect()
    assert len(rows) == sum(len(m) for m in member_lists)
    assert sorted((r["category"], r["entity"] or "") for r in rows) == sorted(
        (f"c{i}", m or "") for i, members in enumerate(member_lists) for m in members)


def test_count_drift_against_landed(spark):
    from strata.plans.quality import count_drift_report

    def listing(n, advertised):
        # Made-up era listing naming n eras.
        results = [{"name": f"e{i}", "url": f"https://api.example.test/v2/era/{i}/"} for i in range(1, n + 1)]
        return json.dumps({"count": advertised, "results": results})

    landed = spark.createDataFrame([("era", i, 0) for i in range(1, 9)], "feed string, doc_id long, page long")
    for listed, expected in [(9, 1), (8, 0), (7, 0)]:
        listings = spark.createDataFrame([("era", 1, None, listing(listed, listed))],
                                         "feed string, fetch_id long, fetched_at timestamp, body string")
        row = count_drift_report(listings, landed).collect()[0]
        assert (row["listed"], row["landed"], row["new_docs"], row["has_new"]) == (listed, 8, expected, expected > 0)


def test_category_listed_twice_counts_twice(spark):
    from strata.plans.marts import category_counts

    categories = spark.createDataFrame([(1, "red"), (1, "red"), (2, "void")], "id long, name string")
    members = spark.createDataFrame([("red", f"e{i}") for i in range(4)] + [("red", None)], "category string, entity string")
    got = {r["category"]: r["member_count"] for r in category_counts(categories, members).collect()}
    assert got == {"red": 8, "void": 0}

"""Rules of landing that single odd fetches could break: exact ids, reruns, empty input, one value per body."""

import datetime

import pytest
from pyspark.sql import functions as F

from strata.functions import documents as D
from strata.plans import jobs
from strata.plans.quality import count_drift, skill_reach
from strata.sources.landing import Layout, landed_index

FETCH = "fetch_id bigint, url string, fetched_at timestamp, body string"
NOON = datetime.datetime(2026, 5, 1, 12)
LARGE = 9007199254740993  # the first whole number that a double cannot hold


def _tables(spark, folder, eras=(), listings=()):
    for feed in ("entity", "category", "skill", "family"):
        spark.createDataFrame([], FETCH).write.parquet(f"{folder}/{feed}_docs.parquet")
    spark.createDataFrame(list(eras), FETCH).write.parquet(f"{folder}/era_docs.parquet")
    spark.createDataFrame(list(listings), "feed string, " + FETCH).write.parquet(f"{folder}/listings.parquet")
    return str(folder)


def _era(fetch_id, era_id, at=NOON):
    body = f'{{"id": {era_id}, "name": "era-{era_id}", "families": [], "categories": []}}'
    return fetch_id, f"https://x.test/era/{era_id}/", at, body


def test_nothing_to_land_gives_no_rows(spark, tmp_path):
    layout = Layout(f"file://{tmp_path}/out")
    folder = _tables(spark, tmp_path / "in")
    for _ in range(2):
        assert jobs.land_feeds(spark, folder, layout).count() == 0


def test_second_check_of_a_day_lands_the_new_era(spark, tmp_path):
    def check(fetch_id, hour, count):
        return "era", fetch_id, "https://x.test/era/", NOON.replace(hour=hour), f'{{"count": {count}, "results": []}}'
    early = NOON.replace(hour=1)
    folder = _tables(spark, tmp_path / "in", [_era(1, 1, early), _era(2, 2, NOON)], [check(1, 2, 1), check(2, 4, 2)])
    layout = Layout(f"file://{tmp_path}/out")
    checks = {r["fetch_id"]: r["new_eras"] for r in jobs.run_era_refresh(spark, folder, layout).collect()}
    assert checks == {1: 0, 2: 1}
    assert {r["doc_id"] for r in landed_index(spark, layout).collect()} == {1, 2}


def test_a_feed_with_only_a_broken_listing_is_reported(spark, tmp_path):
    folder = _tables(spark, tmp_path / "in", [_era(1, 1)], [("skill", 1, "https://x.test/skill/", NOON, '{"count": 3, "res')])
    rows = {r["feed"]: (r["listed"], r["landed"], r["has_new"]) for r in count_drift(spark, folder).collect()}
    assert rows == {"skill": (0, 0, False), "era": (0, 1, False)}


@pytest.mark.parametrize("body, accepted", [
    ('{"a": 1}', True), (' {"a": 1}\n', True), ('{"a": 1, "a": 2}', True), ('{"a": 1} more', False),
    ('{"a": 1}{"a": 1}', False), ('{"a": 1}, {"a": 1}', False), ('{"a": 1', False), ("", False), (None, False)])
def test_a_body_is_exactly_one_value(spark, body, accepted):
    row = spark.createDataFrame([(body,)], "body string").select(D.parse_body(F.col("body")).isNotNull().alias("ok")).first()
    assert row["ok"] is accepted


def test_skill_reach_is_exact_for_small_skills_and_close_for_large_ones(spark):
    large = spark.range(60_000).select(F.lit("large").alias("skill"), F.concat(F.lit("e"), F.col("id") % 50_000).alias("entity"))
    small = spark.createDataFrame([("small", f"e{i % 99}") for i in range(300)] + [("none", None)], "skill string, entity string")
    found = {r["skill"]: r["learners"] for r in skill_reach(large.unionByName(small)).collect()}
    assert found["small"] == 99 and found["none"] == 0 and abs(found["large"] - 50_000) < 2_500

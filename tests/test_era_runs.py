"""Era checks that fetch what they find, on a small made-up source."""

import datetime
import json

from pyspark.sql import functions as F

from strata.plans import era_runs
from strata.sources.landing import Layout, landed_index

DAY = datetime.datetime(2026, 3, 1)


def body(i, page=0):
    return json.dumps({"id": i, "name": f"era-{i}", "page": page, "families": [], "categories": [], "dropped": 1})


def listing(day, count, ids, fetch_id=None):
    text = json.dumps({"count": count, "results": [{"url": f"u{i}"} for i in ids]})
    return ("era", fetch_id or day, DAY + datetime.timedelta(days=day), text)


def test_checks_request_only_when_eras_are_missing(spark, tmp_path):
    # Made-up answers: era 1 has two pages, u3 never answers, u5 answers with something that is no era.
    answers = spark.createDataFrame([("u1", body(1)), ("u1", body(1, 1)), ("u2", body(2)), ("u4", body(4)), ("u5", "{}")], "url string, body string")
    requests = []

    def source(urls):
        requests.append(sorted(r["url"] for r in urls.collect()))
        return answers.join(urls, "url")

    rows = [listing(1, 2, [1, 2]), listing(1, 2, [1, 2]), listing(2, 2, [1, 2, 4]), listing(3, 3, [1, 3]), listing(4, 3, [3, 4, 4, 5]),
            listing(5, 3, [1, 2, 4]), ("era", 6, DAY, "not json"), listing(7, "many", [1]), ("skill", 8, DAY, listing(8, 9, [1])[3])]
    listings = spark.createDataFrame(rows, "feed string, fetch_id long, fetched_at timestamp, body string")
    layout = Layout(f"file://{tmp_path}/eras")
    landed = era_runs.run_era_checks(spark, layout, era_runs.checks_of(listings), source)
    assert sorted((r["doc_id"], r["page"], r["name"], r["check_id"]) for r in landed.collect()) == [
        (1, 0, "era-1", 1), (1, 1, "era-1", 1), (2, 0, "era-2", 1), (4, 0, "era-4", 4)]
    assert requests == [["u1", "u2"], ["u1", "u3"], ["u3", "u4", "u5"]]
    log = spark.read.parquet(layout.era_checks).orderBy("check_time").collect()
    assert [(r["fetch_id"], r["landed"], r["new_eras"]) for r in log] == [(1, 0, 2), (2, 2, 0), (3, 2, 1), (4, 2, 1), (5, 3, 0)]
    assert log[1]["message"] == "No new generations!" and log[2]["message"] == "New generations available, 1 will be downloaded"
    files = {p.name: json.loads(p.read_text()) for p in (tmp_path / "eras/landing/era").glob("*/*.json")}
    assert files["1_1.json"] == {"id": 1, "name": "era-1", "page": 1, "families": [], "categories": []} and len(files) == 4

    again = era_runs.run_era_checks(spark, layout, era_runs.checks_of(listings), source)
    assert again.count() == 4 and len(requests) == 3 and spark.read.parquet(layout.era_checks).count() == 5


def test_without_checks_nothing_lands(spark, tmp_path):
    none = spark.createDataFrame([], "feed string, fetch_id long, fetched_at timestamp, body string")
    layout = Layout(str(tmp_path / "eras"))
    assert era_runs.run_era_checks(spark, layout, era_runs.checks_of(none)).count() == 0
    assert landed_index(spark, layout) is None or landed_index(spark, layout).where(F.col("feed") == "era").count() == 0

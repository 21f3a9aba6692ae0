"""Fetch runs that are stopped and resumed, on a small made-up source."""

import pytest

from strata.plans.fetch_attempts import recorded, run_attempts, with_bodies
from strata.sources.landing import Layout

# Made-up answers by attempt: u1 answers at once, u2 after a failure and half a document, u3 with a document that cannot
# land, u4 never, u5 too late.
ANSWERS = [("era", "u1", 1, 11, "{}"), ("era", "u2", 1, 21, None), ("era", "u2", 2, 22, '{"id": 1, '), ("era", "u2", 3, 23, '{"id": 1}'),
           ("skill", "u3", 1, 31, '{"id": null}'), ("skill", "u5", 4, 54, "{}")]
EXPECTED = [("era", "u1", 1, 11), ("era", "u2", 3, 23), ("skill", "u3", 1, 31), ("skill", "u4", 3, None), ("skill", "u5", 3, None)]


@pytest.mark.parametrize("stops", [(), (1, 2, 5)])
def test_stops_change_no_row_and_answered_urls_are_not_asked_again(spark, tmp_path, stops):
    answers = spark.createDataFrame(ANSWERS, "feed string, url string, attempt long, answer_id long, body string")
    urls = spark.createDataFrame([*[r[:2] for r in EXPECTED], ("era", "u1")], "feed string, url string")
    layout, calls, asked = Layout(str(tmp_path / "run")), [], []

    def source(due):
        calls.append(1)
        if len(calls) in stops:
            raise InterruptedError
        asked.extend((r["url"], r["attempt"]) for r in due.collect())
        return answers.join(due, ["feed", "url", "attempt"])

    for _ in stops:
        with pytest.raises(InterruptedError):
            run_attempts(spark, layout, urls, source, portions=2)
    assert sorted(map(tuple, run_attempts(spark, layout, urls, source, portions=2).collect()), key=str) == EXPECTED
    assert len(asked) == len(set(asked)) == recorded(spark, layout).count() == 11
    n = len(calls)
    more = urls.unionByName(spark.createDataFrame([("era", "u6")], urls.schema))
    assert run_attempts(spark, layout, urls, source).count() == 5 and len(calls) == n
    assert run_attempts(spark, layout, more, source).count() == 6 and recorded(spark, layout).count() == 14


@pytest.mark.parametrize("how", ["inner", "left"])
def test_joining_requests_with_their_answers_sorts_no_bodies(spark, tmp_path, how):
    spark.createDataFrame(ANSWERS, "feed string, url string, attempt long, answer_id long, body string").write.parquet(str(tmp_path / "answers"))
    answers = spark.read.parquet(str(tmp_path / "answers"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for requests that are too many to be sent to all tasks
    try:
        joined = with_bodies(answers.select("feed", "url", "attempt"), answers, ["feed", "url", "attempt"], how)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == len(ANSWERS)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan

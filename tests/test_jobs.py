"""Landing, staging, loading and publishing: right rows, written once, reruns add nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from strata.plans import jobs, loads, marts, quality, warehouse
from strata.plans.documents import landed_documents, landing_inputs, rejected_fetches
from strata.plans.specs import TABLES
from strata.sources.landing import VERDICT_COLUMNS, Layout, land, land_verdicts, landed_index
from strata.plans.published import MARTS
from strata.plans.stored import append_batch


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _layout():
    return Layout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _files(folder):
    out = {}
    for parent, _, names in os.walk(folder):
        for name in names:
            path = os.path.join(parent, name)
            with open(path) as fh:
                out[os.path.relpath(path, folder)] = fh.read()
    return out


def test_full_load_counts_match_loaders_and_rerun_changes_nothing(spark, small):
    layout = _layout()
    first = {r["table_name"]: r["row_count"] for r in jobs.run_full_load(spark, small, layout).collect()}
    expected = {t: warehouse.computed_table(spark, small, t).count() for t in TABLES}
    assert first == expected
    files = _files(os.path.join(layout.root, "landing"))
    again = {r["table_name"]: r["row_count"] for r in jobs.run_full_load(spark, small, layout).collect()}
    assert again == first
    assert _files(os.path.join(layout.root, "landing")) == files
    for mart in MARTS:
        assert_same_rows(rows_of(spark.sql(f"SELECT * FROM {mart}")), rows_of(getattr(marts, mart)(spark, small)), ordered=True)


def test_landing_writes_each_key_once(spark, small):
    layout = _layout()
    land(spark, layout, landed_documents(spark, small), rejected_fetches(spark, small))
    landed = landed_index(spark, layout)
    n = landed.count()
    assert n == landed.select("feed", "doc_id", "page").distinct().count()
    land(spark, layout, landed_documents(spark, small))
    assert landed_index(spark, layout).count() == n
    names = {f"{r['feed']}/batch=1/{r['doc_id']}_{r['page']}.json" for r in landed.collect()}
    assert set(_files(layout.landing)) == names


def test_check_log_keeps_first_entry_per_date(spark, small):
    layout = _layout()
    checks = quality.era_check_replay(spark, small)
    first = jobs.append_check_log(spark, layout, checks).count()
    assert first == checks.select(F.to_date("check_time")).distinct().count()
    assert jobs.append_check_log(spark, layout, checks).count() == 0
    assert spark.read.parquet(layout.check_log).count() == first


def test_null_in_required_column_fails_the_load(spark, tmp_path):
    # Made-up staged document whose name is null.
    docs = spark.createDataFrame([('{"id": 3, "name": null, "members": []}', 0)], "body string, page long") \
        .select(F.parse_json("body").alias("document"), "page")
    layout = Layout(str(tmp_path))
    with pytest.raises(Exception):
        append_batch(spark, layout, TABLES["categories"], docs, 0)


def test_changed_content_for_a_landed_key_is_ignored(spark, tmp_path):
    # Made-up family documents: the same key fetched again later with other content.
    layout = Layout(str(tmp_path / "wh"))
    first = spark.createDataFrame(
        [("family", 7, 0, "fam", 1, None, '{"id": 7, "name": "fam", "varieties": []}')],
        "feed string, doc_id long, page long, name string, fetch_id long, fetched_at timestamp, body string",
    ).withColumn("document", F.parse_json("body")).drop("body")
    later = first.withColumn("fetch_id", F.lit(2).cast("long")).withColumn(
        "document", F.parse_json(F.lit('{"id": 7, "name": "fam", "varieties": [{"entity": {"name": "x"}}]}')))
    land(spark, layout, first)
    land(spark, layout, later)
    landed = landed_index(spark, layout).collect()
    assert [(r["doc_id"], r["fetch_id"]) for r in landed] == [(7, 1)]
    files = _files(layout.landing)
    assert list(files) == ["family/batch=1/7_0.json"] and '"varieties":[]' in files["family/batch=1/7_0.json"]


def test_era_refresh_logs_once_and_lands_new_eras(spark, small):
    layout = _layout()
    checks = jobs.run_era_refresh(spark, small, layout)
    logged = spark.read.parquet(layout.check_log).count()
    assert logged == checks.select(F.to_date("check_time")).distinct().count()
    eras = landed_index(spark, layout).where(F.col("feed") == "era")
    expected = landed_documents(spark, small, ("era",)).count()
    assert eras.count() == expected
    jobs.run_era_refresh(spark, small, layout)
    assert spark.read.parquet(layout.check_log).count() == logged
    assert landed_index(spark, layout).where(F.col("feed") == "era").count() == expected


def test_replayed_landing_batch_changes_nothing(spark, small):
    from strata.plans.documents import landing_inputs
    from strata.sources.landing import VERDICT_COLUMNS, land_verdicts, quarantine

    layout = _layout()
    verdicts = landing_inputs(spark, small, ("era", "entity")).select(*VERDICT_COLUMNS)
    land_verdicts(spark, layout, verdicts, batch=1)
    first = sorted(rows_of(landed_index(spark, layout)))
    rejected = sorted(rows_of(quarantine(spark, layout)))
    files = _files(layout.landing)
    land_verdicts(spark, layout, verdicts, batch=1)
    assert sorted(rows_of(landed_index(spark, layout))) == first
    assert sorted(rows_of(quarantine(spark, layout))) == rejected
    assert _files(layout.landing) == files
    land_verdicts(spark, layout, verdicts, batch=2)
    assert landed_index(spark, layout).where("batch = 2").count() == 0
    assert quarantine(spark, layout).where("batch = 2").count() == 0


def test_a_table_that_is_loaded_again_keeps_its_rows_and_ids(spark, small):
    layout = _layout()
    first = rows_of(loads.run_table_load(spark, small, layout, "category_members"))
    assert sorted(r[0] for r in first) == list(range(1, len(first) + 1))
    assert_same_rows(rows_of(loads.run_table_load(spark, small, layout, "category_members")), first)

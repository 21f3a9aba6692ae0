"""Every query with a DuckDB statement returns exactly its rows, on regular and on odd tables."""

import os

import pytest

from helpers import assert_same_rows, duck, rows_of, sql_rows
from strata.plans import affinity, documents, histories, loads, marts, profiles, quality, repairs, sql, versions, warehouse
from strata.plans.specs import TABLES

MODULES = (affinity, documents, histories, loads, marts, profiles, quality, repairs, versions)
ORDERED = {"mart_category_counts", "mart_skill_counts", "mart_entity_scores", "mart_category_by_era"}
QUERY_FUNCTION = {"refresh_eras": (quality, "era_check_replay"), "land_documents": (documents, "landed_documents")}


def _function(name):
    if name in QUERY_FUNCTION:
        module, attr = QUERY_FUNCTION[name]
        return getattr(module, attr)
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


# Documents are compared as JSON values, not text: see test_keep_keys_documents_as_json_values.
JSON_VALUED = {"keep_keys"}


@pytest.mark.parametrize("name", [n for n in sql.available() if n not in JSON_VALUED])
def test_query_matches_statement(spark, folder, name):
    df = _function(name)(spark, folder)
    con = duck(folder)
    expected_columns = [d[0] for d in con.execute(sql.statement(name)).description]
    columns = [c for c in expected_columns if c in df.columns]
    assert set(columns) == set(expected_columns)
    got = rows_of(df, columns)
    expected = sql_rows(con, sql.statement(name), columns)
    assert_same_rows(got, expected, ordered=name in ORDERED)


@pytest.mark.parametrize("table", [t for t, s in TABLES.items() if s.link_id])
def test_link_table_rows_and_ids(spark, folder, table):
    df = warehouse.computed_table(spark, folder, table)
    spec = TABLES[table]
    cols = [c.name for c in spec.columns]
    rows = df.collect()
    got = [tuple(r[c] for c in cols) for r in rows]
    expected = sql_rows(duck(folder), sql.table_statement(table), cols)
    assert_same_rows(got, expected)
    ids = sorted(r["link_id"] for r in rows)
    assert ids == list(range(1, len(rows) + 1))


def test_keep_keys_documents_as_json_values(spark, folder):
    import json

    got = {r["fetch_id"]: (r["feed"], json.loads(r["document"])) for r in documents.keep_keys(spark, folder).collect()}
    expected = {}
    for fetch_id, feed, kept, has_page, page_value in duck(folder).execute(sql.statement("keep_keys")).fetchall():
        doc = json.loads(kept)
        if has_page:
            doc["page"] = json.loads(page_value)
        expected[fetch_id] = (feed, doc)
    assert got == expected


def test_skill_reach_within_bounds(spark, folder):
    got = {r["skill"]: r["learners"] for r in quality.skill_reach_approx(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        sql.table_statement("skill_members").rstrip().replace(
            "SELECT * FROM t_skill_members", "SELECT skill, count(DISTINCT entity) FROM t_skill_members GROUP BY skill")
    ).fetchall())
    assert set(got) == set(exact)
    for skill, n in exact.items():
        if n < 100:
            assert got[skill] == n, skill
        else:
            assert abs(got[skill] - n) <= 0.05 * n, skill

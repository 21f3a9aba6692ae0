"""Loaders and marts over the hand-made edge-case documents give the expected rows and order."""

import tempfile

import pytest

from edge_fixture import MARTS, TABLE_ROWS, write_tables
from strata.plans import documents, marts, warehouse
from strata.plans.specs import TABLES


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_tables(spark, path)
    return path


@pytest.mark.parametrize("table", list(TABLES))
def test_table_row_counts(spark, folder, table):
    assert warehouse.computed_table(spark, folder, table).count() == TABLE_ROWS[table]


@pytest.mark.parametrize("mart", list(MARTS))
def test_marts_in_order(spark, folder, mart):
    rows = [tuple(r) for r in getattr(marts, mart)(spark, folder).collect()]
    assert rows == MARTS[mart]


def test_rotation_of_entities(spark, folder):
    got = {r["fetch_id"]: (r["original"], [(h["era"], h["categories"]) for h in r["history"]])
           for r in documents.rotate_history(spark, folder).collect()}
    by_name = {r["fetch_id"]: r["name"] for r in documents.valid_documents(spark, folder, ("entity",)).collect()}
    named = {by_name[k]: v for k, v in got.items()}
    assert named["b"] == (["red", "blue"], [("g2", ["gold", "blue"])])
    assert named["c"] == (["red"], [("g1", ["red", "blue"]), ("g9", ["green"])])
    assert named["a"] == (["red"], [])


def test_debut_eras(spark, folder):
    got = {r["entity"]: r["debut_era"] for r in marts.entity_debut(spark, folder).collect()}
    # e has no family; d's family era (9) is later than its category era.
    assert got == {"a": 1, "b": 1, "b2": 2, "c": 2, "d": 9}


def test_era_successors_skip_gaps(spark, folder):
    got = {r["era_id"]: r["next_era_id"] for r in marts.era_successors(spark, folder).collect()}
    assert got == {1: 2, 2: 4, 4: 9, 9: None}

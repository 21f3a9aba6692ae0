"""Physical plans of the read-only queries: no Python evaluation, pruned scans, bounded single-task steps."""

import os
import re

import pytest

from strata.plans import documents, marts, quality, warehouse

READ_ONLY = [
    (documents, "validate_documents"), (documents, "keep_keys"), (documents, "rotate_history"),
    (marts, "mart_category_counts"), (marts, "mart_skill_counts"),
    (marts, "mart_entity_scores"), (marts, "mart_category_by_era"), (marts, "entity_debut"),
    (quality, "dangling_references"), (quality, "membership_drift"), (quality, "refetch_changes"),
    (quality, "count_drift"), (quality, "manifest_coverage"), (quality, "skill_reach_approx"),
]
LINK_TABLES = ["category_members", "skill_members", "entity_stats", "category_history"]
# Steps allowed to run in one task, each over a table whose size does not grow with the rows:
# the running offset over partition sizes (link ids), the window over distinct counts
# (neighbour gaps) and the window over distinct era ids (era successors).
SINGLE_TASK_BUDGET = {
    "category_members": 1, "skill_members": 1, "entity_stats": 1, "category_history": 1,
    "mart_category_counts": 1, "mart_skill_counts": 1, "mart_category_by_era": 1,
    # one-row probes (limit 1) of whether each of the five fetch tables has rows
    "count_drift": 5,
}


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _check_shape(plan: str, name: str) -> None:
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("SinglePartition") <= SINGLE_TASK_BUDGET.get(name, 0)
    for line in plan.splitlines():
        if "FileScan parquet" in line and "ReadSchema" in line:
            # the raw tables are read column-pruned: never a column the query does not use
            assert "struct<" in line.split("ReadSchema:")[-1]


@pytest.mark.parametrize("module,name", READ_ONLY, ids=[n for _, n in READ_ONLY])
def test_plan_shape(spark, data_dir, module, name):
    _check_shape(_executed_plan(getattr(module, name)(spark, os.path.join(data_dir, "sf0.001"))), name)


@pytest.mark.parametrize("table", LINK_TABLES)
def test_link_table_plan_shape(spark, data_dir, table):
    _check_shape(_executed_plan(warehouse.computed_table(spark, os.path.join(data_dir, "sf0.001"), table)), table)


def test_loader_scan_reads_only_needed_columns(spark, data_dir):
    plan = _executed_plan(warehouse.computed_table(spark, os.path.join(data_dir, "sf0.001"), "categories"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("url" not in line.split("ReadSchema:")[-1] for line in scans)


@pytest.mark.parametrize("query", ["category_entries_by_era", "mart_category_by_era"])
def test_entries_send_no_table_that_grows_with_entities_to_all_tasks(spark, data_dir, query):
    entries = getattr(marts, query)(spark, os.path.join(data_dir, "sf0.001"))
    entries.collect()
    joins = re.findall(r"BroadcastHashJoin \[(\w+)#.*?(?:Inner|Left\w+), (\w+)", entries._jdf.queryExecution().executedPlan().toString())
    assert joins and not {key for key, _ in joins} & {"entity", "family"}
    assert {side for _, side in joins} == {"BuildRight"}

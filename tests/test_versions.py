"""Document histories, repaired references and skill affinity over small made-up documents."""

import datetime
import json
import tempfile

from edge_fixture import CATEGORIES, ENTITIES, SKILLS
from strata.plans import affinity, repairs, versions
from strata.plans.specs import FEEDS

START = datetime.datetime(2026, 1, 30)
FETCH = "fetch_id long, url string, fetched_at timestamp, body string"


def folder_with(spark, bodies):
    """Fetch tables in a new folder; ``bodies`` are (feed, fetch id, day, body text)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for feed, spec in FEEDS.items():
        rows = [(n, f"https://api.example.test/v2/{feed}/1/", START + datetime.timedelta(days=day), body)
                for f, n, day, body in bodies if f == feed]
        spark.createDataFrame(rows, FETCH).write.parquet(f"{folder}/{spec.table}.parquet")
    return folder


def test_history_follows_time_and_not_arrival(spark):
    old, same, new = '{"id":1,"name":"x","members":[1]}', '{"name":"x","id":1e0,"members":[1.0],"other":2}', '{"id":1,"name":"x","members":[2]}'
    bodies = [("category", 1, 0, old), ("category", 2, 4, old), ("category", 3, 1, same), ("category", 4, 3, new),
              ("category", 4, 3, new), ("category", 5, 2, "{broken"), ("category", 6, 40, old)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/history"
    history = versions.write_history(spark, folder_with(spark, bodies), folder)
    day = lambda n: START + datetime.timedelta(days=n)
    got = sorted((r["version"], r["valid_from"], r["valid_to"], r["fetch_id"], r["fetches"]) for r in history.collect())
    # The late fetch 4 cuts the old content in two; the broken fetch 5 ends nothing.
    assert got == [(1, day(0), day(3), 1, 2), (2, day(3), day(4), 4, 1), (3, day(4), None, 2, 2)]
    assert [r["version"] for r in versions.as_of(history, "2026-02-02 12:00:00").collect()] == [2]
    assert versions.as_of(history, "2026-01-29 00:00:00").isEmpty()


def test_references_are_repaired_by_url_only_where_the_name_is_unknown(spark):
    ref = lambda name, end: {"name": name, "url": f"https://api.example.test/v2/entity/{end}"}
    learned = [ref("Bulb ", "7/?page=0"), ref("bulb", "8/"), ref("lost", "99"), ref("odd", "x7"), {"name": "bare"}, ref("Bulb ", "7/?page=0")]
    entity = lambda i, name: json.dumps({"id": i, "name": name, "stats": [], "past_categories": [], "categories": []})
    bodies = [("entity", 1, 0, entity(7, "bulb")), ("entity", 2, 0, entity(8, "ivy")),
              ("skill", 3, 0, json.dumps({"id": 1, "name": "s", "learned_by": learned}))]
    root = folder_with(spark, bodies)
    docs = repairs.landed_documents(spark, root, carry=["fetch_id", "name", "document"])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables"
    got = {(r["name"], r["repaired_name"], r["refs"]) for r in repairs.write_repaired(docs, folder).collect()}
    assert got == {("Bulb ", "bulb", 2), ("lost", None, 1), ("odd", None, 1), ("bare", None, 1)}
    copies = sorted(r["entity"] for r in spark.read.parquet(f"{folder}/skill_members").collect())
    assert copies == ["bare", "bulb", "bulb", "bulb", "lost", "odd"]


def test_affinity_against_sets(spark):
    entities = [(e["name"], e["now"] + e["now"][:1]) for e in ENTITIES] + [(None, ["red"]), ("z", [None])]
    members = [(s, m) for s, names in SKILLS.items() for m in names] * 2 + [("s1", "stranger"), ("s1", None)]
    got = {(r["category"], r["skill"]): tuple(r)[2:] for r in affinity.affinity(
        spark.createDataFrame(entities, "name string, categories array<string>"),
        spark.createDataFrame(members, "skill string, entity string")).collect()}
    expected = {}
    for category in CATEGORIES:
        holders = {e["name"] for e in ENTITIES if category in e["now"]}
        for skill, learners in SKILLS.items():
            if both := holders & set(learners):
                lift = (len(both) / len(holders)) / (len(learners) / (len(ENTITIES) + 1))
                expected[category, skill] = (len(both), len(holders), len(learners), lift)
    assert got == expected

"""A small made-up document set with the awkward cases, written as fetch tables.

Made up for the tests: five eras with a gap in ids, six entities (one without a family, one with
a category newer than its family, one that keeps a category across a change, one whose last
change names the last era), an empty category and an empty skill, tied counts and NULL stats.
Entities are given before rotation: ``now`` is the current list, ``past`` the held-until history.
"""

import datetime
import json

ERAS = [
    {"id": 1, "name": "g1", "families": ["fa", "fb"], "categories": ["red", "blue"]},
    {"id": 2, "name": "g2", "families": ["fc"], "categories": ["green"]},
    {"id": 4, "name": "g4", "families": [], "categories": ["gold"]},
    {"id": 9, "name": "g9", "families": ["fd"], "categories": []},
]
ENTITIES = [
    {"name": "a", "stats": [10, 20], "now": ["red"], "past": []},
    {"name": "b", "stats": [15, 15], "now": ["gold", "blue"], "past": [{"era": "g2", "was": ["red", "blue"]}]},
    {"name": "b2", "stats": [50, None], "now": ["green"], "past": []},
    {"name": "c", "stats": [], "now": ["green"], "past": [{"era": "g1", "was": ["red"]}, {"era": "g9", "was": ["red", "blue"]}]},
    {"name": "d", "stats": [None], "now": ["red"], "past": []},
    {"name": "e", "stats": [5], "now": ["blue"], "past": []},
]
FAMILIES = {"fa": ["a"], "fb": ["b", "b2"], "fc": ["c"], "fd": ["d"]}
CATEGORIES = {"red": ["a", "d"], "blue": ["b", "e"], "green": ["b2", "c"], "gold": ["b"], "void": []}
SKILLS = {"s1": ["a", "b", "c"], "s2": ["a", "b", "d"], "s3": ["a"], "s4": []}

BASE = "https://api.example.test/v2"


def ref(feed, name):
    return {"name": name, "url": f"{BASE}/{feed}/{name}/"}


def documents():
    """(feed, url, body dict) of every document."""
    out = []
    for e in ERAS:
        out.append(("era", f"{BASE}/era/{e['id']}/?page=0", {
            "id": e["id"], "name": e["name"], "page": 0,
            "families": [ref("family", f) for f in e["families"]],
            "categories": [ref("category", c) for c in e["categories"]],
            "main_region": ref("region", "r"),
        }))
    for i, e in enumerate(ENTITIES, start=1):
        cats = lambda names: [{"slot": k, "category": ref("category", c)} for k, c in enumerate(names, start=1)]
        out.append(("entity", f"{BASE}/entity/{i}/", {
            "id": i, "name": e["name"], "height": 3,
            "stats": [{"base_value": v, "effort": 0, "stat": ref("stat", f"stat-{k}")} for k, v in enumerate(e["stats"], start=1)],
            "categories": cats(e["now"]),
            "past_categories": [{"era": ref("era", p["era"]), "categories": cats(p["was"])} for p in e["past"]],
        }))
    for i, (name, members) in enumerate(FAMILIES.items(), start=1):
        out.append(("family", f"{BASE}/family/{i}/", {
            "id": i, "name": name, "color": ref("color", "blue"),
            "varieties": [{"entity": ref("entity", m), "is_default": True} for m in members],
        }))
    for i, (name, members) in enumerate(CATEGORIES.items(), start=1):
        out.append(("category", f"{BASE}/category/{i}/?page=0", {
            "id": i, "name": name, "page": 0,
            "members": [{"entity": ref("entity", m), "slot": 1} for m in members],
        }))
    for i, (name, learners) in enumerate(SKILLS.items(), start=1):
        out.append(("skill", f"{BASE}/skill/{i}/?page=0", {
            "id": i, "name": name, "page": 0, "power": 40,
            "learned_by": [ref("entity", m) for m in learners],
        }))
    return out


def write_tables(spark, folder):
    """Write the documents as the five fetch tables and an empty listings table under ``folder``."""
    feeds = {"entity": "entity_docs", "category": "category_docs", "skill": "skill_docs",
             "family": "family_docs", "era": "era_docs"}
    start = datetime.datetime(2026, 1, 1)
    rows = {t: [] for t in feeds.values()}
    for n, (feed, url, body) in enumerate(documents(), start=1):
        rows[feeds[feed]].append((n, url, start + datetime.timedelta(hours=n), json.dumps(body)))
    for table, data in rows.items():
        spark.createDataFrame(data, "fetch_id long, url string, fetched_at timestamp, body string") \
            .write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
    spark.createDataFrame([], "fetch_id long, feed string, url string, fetched_at timestamp, body string") \
        .write.mode("overwrite").parquet(f"{folder}/listings.parquet")


TABLE_ROWS = {
    "categories": 5, "skills": 4, "entities": 6, "eras": 4, "category_members": 7, "skill_members": 7,
    "entity_stats": 8, "family_members": 5, "era_families": 4, "initial_categories": 7, "era_categories": 4,
    "category_history": 5,
}

MARTS = {
    "mart_category_counts": [("void", 0, 1, None), ("gold", 1, 1, 1), ("blue", 2, 0, 1), ("green", 2, 0, 0), ("red", 2, None, 0)],
    "mart_skill_counts": [("s1", 3, 0, None), ("s2", 3, 2, 0), ("s3", 1, None, 2)],
    "mart_entity_scores": [("b2", 50), ("a", 30), ("b", 30), ("e", 5), ("d", None)],
    "mart_category_by_era": [
        ("blue", 1, 1, 0, 1, 0, 0, 0, 0),
        ("gold", 0, 0, 0, 1, 0, 0, 0, 0),
        ("green", 0, 1, 0, 0, 0, 0, 0, 0),
        ("red", 2, 1, 0, 0, 0, 0, 0, 0),
        ("void", 0, 0, 0, 0, 0, 0, 0, 0),
    ],
}

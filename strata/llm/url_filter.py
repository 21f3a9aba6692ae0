"""Allow or block pages by URL rules, and by the words in their host and path where no rule fits.

Host names often run words together (``thebestshoes``). Each name is split into its most likely
words by a Viterbi search over word frequencies counted in the pages' own text. A multinomial
naive Bayes model then learns from all pages that a rule decides which host and path words go
with blocked pages, and judges the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import new_work_folder, read_table, through_file

MAX_WORD = 20


@dataclass(frozen=True)
class Rule:
    """``verdict`` holds for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def with_address(pages: DataFrame) -> DataFrame:
    """page_id, host (A-Z in lower case) and path; both empty where the URL is NULL or has no ``://``."""
    at = F.locate("://", F.col("url"))
    rest = F.when(at > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    return pages.select("page_id", rest.alias("rest")).select(
        "page_id",
        F.translate(F.regexp_extract("rest", "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path"))


def matching_rule(rules: Sequence[Rule]) -> Column:
    """rule and verdict of the longest rule that fits host and path, NULL if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most likely words that ``name`` is made of; unseen words get less likely with every letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - MAX_WORD), end):
            n = counts.get(name[start:end], 0)
            score = math.log(n / total) if n else math.log(10 / total) - (end - start) * math.log(10)
            options.append((best[start][0] + score, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def _names(text: Column) -> Column:
    """Runs of letters, and 0 for each run of digits."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), r"\p{N}+", " 0 "), r"[^\p{L}0]+"), lambda w: w != "")


def name_words(names: DataFrame, texts: DataFrame) -> DataFrame:
    """name and words for each distinct name, split by the word frequencies in column html of ``texts``."""
    counts = (
        texts.select(F.explode(F.split(F.lower(F.regexp_replace("html", "<[^>]*>", " ")), r"[^\p{L}]+")).alias("part"))
        .filter(F.length("part").between(1, MAX_WORD)).groupBy("part").agg(F.count(F.lit(1)).alias("n")))
    counts = through_file(counts, new_work_folder(texts.sparkSession, "words"))
    total = int(counts.agg(F.sum("n")).first()[0] or 0) + 1
    starts = F.sequence(F.lit(1), F.length("name"))
    parts = names.select("name", F.explode(starts).alias("start")).select(
        "name", F.explode(F.transform(F.sequence(F.lit(1), F.lit(MAX_WORD)), lambda n: F.substring("name", F.col("start"), n))).alias("part"))
    known = parts.distinct().join(counts, "part", "left").groupBy("name").agg(
        F.collect_list(F.when(F.col("n").isNotNull(), F.struct("part", "n"))).alias("known"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            words = [split_name(r["name"], {k["part"]: k["n"] for k in r["known"]}, total) for r in rows]
            yield pa.RecordBatch.from_arrays([batch["name"], pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    return known.mapInArrow(split, "name string, words array<string>")


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and score of every page.

    A fitting rule decides, the longest if several fit. Otherwise the verdict is block where the
    log-odds ``score`` of the host and path words is above 0, else allow. Pages without an address
    are judged by how common blocked pages are. Repeated rows are judged alike. An empty table
    gives no rows; ``pages`` may have other columns.
    """
    folder = new_work_folder(pages.sparkSession, "urls")
    urls = through_file(
        with_address(pages).withColumn("found", matching_rule(rules)).select("page_id", "host", "path", "found.rule", "found.verdict"),
        f"{folder}/urls")
    blocked, allowed = (F.sum((F.col("verdict") == v).cast("long")) for v in ("block", "allow"))
    # Hosts are counted before their words are looked up, so a host with very many pages is one row.
    hosts = urls.groupBy("host").agg(F.coalesce(blocked, F.lit(0)).alias("blocked"), F.coalesce(allowed, F.lit(0)).alias("allowed"))
    host_names = through_file(hosts.withColumn("name", F.explode(_names(F.col("host")))), f"{folder}/hosts")
    words = name_words(host_names.select("name").distinct(), pages)
    host_words = through_file(host_names.join(words, "name").withColumn("word", F.explode("words")), f"{folder}/host_words")
    path_words = urls.select("path", "verdict", F.explode(_names(F.col("path"))).alias("word"))
    counts = (
        host_words.select("word", "blocked", "allowed")
        .unionByName(path_words.groupBy("word").agg(F.coalesce(blocked, F.lit(0)).alias("blocked"), F.coalesce(allowed, F.lit(0)).alias("allowed")))
        .groupBy("word").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed")))
    counts = through_file(counts, f"{folder}/counts")
    totals = counts.agg(F.sum("blocked"), F.sum("allowed"), F.count(F.lit(1))).first()
    n_blocked, n_allowed = (int(n or 0) + totals[2] + 1 for n in totals[:2])
    model = counts.select("word", (F.log((F.col("blocked") + 1) / n_blocked) - F.log((F.col("allowed") + 1) / n_allowed)).alias("odds"))
    seen = hosts.agg(F.sum("blocked"), F.sum("allowed")).first()
    prior = math.log((int(seen[0] or 0) + 1) / (int(seen[1] or 0) + 1))
    host_score = host_words.join(model, "word").groupBy("host").agg(F.sum("odds").alias("host_odds"))
    # Numbers count alike, so far fewer different paths than pages have to be scored.
    shape = F.concat_ws(" ", _names(F.col("path")))
    path_score = (
        urls.select(shape.alias("shape")).distinct().withColumn("word", F.explode(F.split("shape", " ")))
        .join(model, "word").groupBy("shape").agg(F.sum("odds").alias("path_odds")))
    score = F.lit(prior) + F.coalesce("host_odds", F.lit(0.0)) + F.coalesce("path_odds", F.lit(0.0))
    return (
        urls.withColumn("shape", shape).join(host_score, "host", "left").join(path_score, "shape", "left")
        .withColumn("score", score)
        .select("page_id", "host", "path", "rule",
                F.coalesce("verdict", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_pages(read_table(spark, folder, "pages", ("page_id", "url", "html")))

"""Personal data in texts: fixed patterns, and numbers that weak labelers agree on.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. Beyond them, every
longer number is a candidate on which labelers vote: its shape, a list of country codes, the words
before it, and whether it is one of the patterned finds. Expectation-maximisation estimates from the
votes on all candidates how reliable each labeler is and how likely each candidate is personal. A
logistic classifier trained on those likelihoods decides; what it accepts is added as ``number``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.located import located, touched
from strata.llm.shared import bind, new_work_folder, read_table, through_file, whole_text

# A run of characters that fails at its start fails everywhere, so a match begins where a run does or
# where the last match ended. That and the possessive quantifiers keep long runs linear.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATE = r"(?<![\p{L}\p{N}+])\+?[0-9(][0-9() .-]{5,28}[0-9](?![\p{L}\p{N}])"
CONTACT_WORDS = "tel|telephone|phone|call|mobile|cell|fax|contact|telefon|handy|anruf|teléfono|móvil|téléphone|portable"
OTHER_WORDS = "order|invoice|page|version|isbn|issn|no|nr|id|token|password|figure|table"
COUNTRY_CODES = "1|7|20|27|3[0-469]|4[0-13-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"  # calling codes of one or two digits
ACCEPT = 0.9
LABELERS = ("shape", "gazetteer", "context", "pattern")
FEATURES = ("plus", "grouped", "bracket", "plain", "dotted", "contact", "other", "short", "long")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    n = F.length(_digits(match))
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(n.between(12, 19), _luhn(_digits(match))).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def patterned(text: Column) -> Column:
    """Spans (start, kind number, end, kind) of the fixed patterns, by start and kind."""
    def spans(order: int, kind: str) -> Column:
        valid = F.filter(located(text, KINDS[kind]), lambda m: _valid(kind, m["match"]))
        return F.transform(valid, lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    return F.array_sort(F.concat(*[spans(order, kind) for order, kind in enumerate(KINDS)]))


def _judged(match: Column, same: Column) -> Column:
    """Votes (1 personal, 0 not, -1 no opinion) and features (0 or 1) of a candidate; ``same``: a fixed pattern has it."""
    n, word = F.length(_digits(match["match"])), F.lower(F.regexp_extract(match["before"], r"(\p{L}+)[^\p{L}]*$", 1))
    text = match["match"]
    grouped = text.rlike(r"[0-9)][ .-]+[0-9]{3}[ .-]+[0-9]{2,4}$")
    dotted = text.rlike(r"^[0-9]+(\.[0-9]+)+$")
    plain = text.rlike(r"^[0-9]+$")
    contact, other = word.rlike(f"^(?:{CONTACT_WORDS})$"), word.rlike(f"^(?:{OTHER_WORDS})$")

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, 0).otherwise(-1)

    votes = (vote(grouped & n.between(9, 15), plain | dotted), vote(text.rlike(rf"^(?:\+|00)(?:{COUNTRY_CODES})"), dotted),
             vote(contact, other), vote(same, n < 9))
    features = (text.startswith("+"), grouped, text.contains("("), plain, dotted, contact, other, n < 9, n > 15)
    return F.struct(
        match["start"].alias("start"), match["end"].alias("end"), same.alias("known"),
        F.array(*votes).alias("votes"), F.array(*[f.cast("int") for f in features]).alias("features"))


def labeler_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Likelihood that each vote pattern is personal, by expectation-maximisation over all patterns.

    Every labeler has a chance to vote yes on personal and on other candidates; abstaining tells nothing.
    """
    yes = np.tile([[0.8], [0.2]], votes.shape[1])
    prior = 0.5
    for _ in range(rounds):
        logs = [np.where(votes == 1, np.log(y), np.where(votes == 0, np.log(1 - y), 0)).sum(axis=1) for y in yes]
        likely = 1 / (1 + np.exp(np.clip(logs[1] - logs[0] + np.log((1 - prior) / prior), -50, 50)))
        prior = np.clip((likely @ counts) / counts.sum(), 0.01, 0.99)
        for k, weight in enumerate((likely * counts, (1 - likely) * counts)):
            yes[k] = (weight @ (votes == 1) + (1.6, 0.4)[k]) / (weight @ (votes >= 0) + 2)
    return likely


def fit_classifier(features: np.ndarray, likely: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic weights, the intercept last, for soft labels; ridge keeps unseen features at 0."""
    x = np.column_stack([features, np.ones(len(features))]).astype(float)
    w, scale = np.zeros(x.shape[1]), counts / max(1, counts.sum())
    for _ in range(500):
        w -= 2.0 * (x.T @ ((1 / (1 + np.exp(-np.clip(x @ w, -50, 50))) - likely) * scale) + 1e-4 * w)
    return w


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, base and added spans of every whole text, as arrays of (start, order, end, kind).

    NULL counts as empty; texts without finds have empty arrays. Repeated rows are each searched,
    other columns ignored, and no rows give no rows.
    """
    text = docs.select("doc_id", whole_text().alias("text"))
    found = text.select("doc_id", patterned(F.col("text")).alias("base"), located(F.col("text"), CANDIDATE).alias("candidates"))
    judged = bind(touched(F.col("candidates"), F.filter("base", lambda b: b["kind"] != "ip")), lambda same: F.transform(
        "candidates", lambda m, i: _judged(m, F.get(same, i)))).alias("candidates")
    found = through_file(found.select("doc_id", "base", judged), new_work_folder(docs.sparkSession, "personal"))
    seen = found.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.features").agg(F.count(F.lit(1)).alias("n")).collect()
    added = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    if seen:
        votes, features = np.array([r["votes"] for r in seen]), np.array([r["features"] for r in seen])
        counts = np.array([r["n"] for r in seen], dtype=float)
        weights = fit_classifier(features, labeler_reliability(votes, counts), counts)
        least = float(np.log(ACCEPT / (1 - ACCEPT)))

        def accepted(c: Column) -> Column:
            return sum((F.get(c["features"], F.lit(i)) * float(w) for i, w in enumerate(weights[:-1])), F.lit(float(weights[-1]))) >= least

        added = F.transform(F.filter("candidates", lambda c: ~c["known"] & accepted(c)), lambda c: F.struct(
            c["start"].alias("start"), F.lit(len(KINDS)).alias("order"), c["end"].alias("end"), F.lit("number").alias("kind")))
    return found.select("doc_id", "base", added.alias("added"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents", ("doc_id", "text")))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                        _joined(F.array_sort(F.concat("base", "added"))).alias("spans"))

"""Toxic documents, found by their highest-scoring passages.

Every word scores the log-odds that it comes from a toxic text. Rare words lean on their first
letters and those on the overall rate, each through a Dirichlet prior, so unseen inflections of a
known insult still count. A linear scan finds all maximal scoring segments of a text: the passages
whose scores cannot be raised by growing or shrinking them. How high the best segment of a clean
text gets by chance follows an extreme-value law in the text's length. Segments are measured
against it, their evidence is summed, and a logistic curve turns the sum into a score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import read_table, whole_text

TOXIC_FROM = 0.7
# Letters, digits and underscores with the marks that combine with them, cut alike where words are learned and scored.
MARKS = "".join(c for c in map(chr, range(0x300, 0x10000)) if unicodedata.category(c).startswith("M"))
WORD = re.compile(rf"[\w{MARKS}]+")
SQL_WORD = r"[\p{L}\p{M}\p{N}_]+"
STEMS = (4, 6)  # letters of a word whose counts back it up, widest group first
SAMPLE_ROWS = 50_000  # labelled documents that the model is fitted on, at most
MIN_COUNT = 3  # words and stems seen less often say no more than the next shorter stem
PRIOR_WEIGHT = 2.0
MEMO_WORDS = 500_000
LEAST_EVIDENCE = 1.0
WORD_COST = 0.7  # taken off each word's log-odds, so that ordinary words lower a passage's score


def maximal_segments(scores: Sequence[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of ``scores``, in order, in linear time."""
    # Per open segment: start, end, total before it, total at its end, nearest earlier one that begins lower.
    found: list[tuple[int, int, float, float, int]] = []
    totals = list(accumulate(scores, initial=0.0))
    for i, score in enumerate(scores):
        if score <= 0:
            continue
        before, total = totals[i], totals[i + 1]
        start, at = i, before
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= at:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                break
            start, at, back = found[j][0], found[j][2], found[j][4]
            del found[j:]
            j = back
        found.append((start, i + 1, at, total, j))
    return [(start, end, right - left) for start, end, left, right, _ in found]


@dataclass
class ToxicityModel:
    """``counts`` holds, per word or stem, how many toxic and how many texts in all have it, for each of two folds."""

    counts: dict[str, tuple[int, int, int, int]]
    rates: tuple[float, float]
    chance: float = 1.0
    slope: float = 1.0
    intercept: float = 0.0
    memo: dict[int, dict[str, float]] = field(default_factory=dict)

    def word_score(self, word: str, without: int = -1) -> float:
        """Log-odds of ``word``, learned ``without`` one fold if that is 0 or 1."""
        folds = [f for f in (0, 1) if f != without]
        base = sum(self.rates[f] for f in folds) / len(folds)
        rate = base
        for key in [*(word[:n] + "*" for n in STEMS if len(word) > n), word]:
            if seen := self.counts.get(key):
                toxic, both = (sum(seen[2 * f + k] for f in folds) for k in (0, 1))
                rate = (toxic + PRIOR_WEIGHT * rate) / (both + PRIOR_WEIGHT)
        return math.log(rate / (1 - rate)) - math.log(base / (1 - base)) - WORD_COST

    def word_scores(self, words: list[str], without: int) -> list[float]:
        """The score of each word, looked up where it was seen before."""
        memo = self.memo.setdefault(without, {})
        if len(memo) > MEMO_WORDS:
            memo.clear()
        for word in {w for w in words if w not in memo}:
            memo[word] = self.word_score(word, without)
        return list(map(memo.__getitem__, words))

    def segments(self, text: str, without: int = -1) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words and the maximal segments as word ranges with scores."""
        words = WORD.findall(text.lower())
        return len(words), maximal_segments(self.word_scores(words, without))

    def evidence(self, n_words: int, score: float) -> float:
        """How much less likely than one such segment by chance a segment is, as a logarithm."""
        return score - math.log(self.chance * max(1, n_words))

    def judge(self, text: str, without: int = -1) -> tuple[float, list[tuple[int, int, float]]]:
        """Total evidence and the significant passages as character ranges."""
        n_words, segments = self.segments(text, without)
        passages = [(a, b, e) for a, b, s in segments if (e := self.evidence(n_words, s)) >= LEAST_EVIDENCE]
        if not passages:
            return 0.0, []
        places = [m.span() for m in WORD.finditer(text)]
        if len(places) != n_words:  # lower case can change how a text falls into words
            places = [m.span() for m in WORD.finditer(text.lower())]
        return sum(e for _, _, e in passages), [(places[a][0], places[b - 1][1], e) for a, b, e in passages]

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-min(50.0, max(-50.0, self.slope * evidence + self.intercept))))


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve, by Newton steps that are halved until they help.

    Each text counts by its ``weight``, relative to their mean.
    """
    weight = weight / weight.mean()
    x = np.stack([np.minimum(evidence, 20.0), np.ones_like(evidence)], axis=1)
    prior = np.array([0.1, 0.01])  # keeps the curve finite where evidence separates the labels

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(weight @ (np.logaddexp(0, z) - toxic * z) + prior @ w**2 / 2)

    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(prior), x.T @ (weight * (p - toxic)) + prior * w)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from documents labelled toxic (1) or not (0), at most about ``sample_rows`` of them.

    Half of the sample is kept for toxic ones where there are enough. Chance and curve are fitted on
    scores that each fold gets from words learned in the other. For the curve, each sampled document
    stands for all of its label that were not drawn, so scores keep to the real share of toxic ones.
    """
    spark = docs.sparkSession
    marked = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["n"] for r in marked.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, (0.5, 0.5), 1.0, 1.0, -2.0)
    order = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    rates = {label: min(1.0, sample_rows / 2 / n) for label, n in sizes.items()}
    share = F.when(F.col("toxic") == 1, F.lit(rates[1])).otherwise(F.lit(rates[0]))
    sample = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(marked.filter(order < share)), "doc_id").withColumn(
        "fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(2)).cast("int"))
    words = sample.select("toxic", "fold", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(SQL_WORD), F.lit(0)))).alias("word"))
    keys = F.array(F.col("word"), *[F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS])
    tally = [F.sum(F.when((F.col("fold") == f) & c, 1).otherwise(0)).alias(f"{n}{f}")
             for f in (0, 1) for n, c in (("toxic", F.col("toxic") == 1), ("both", F.lit(True)))]
    # Words are counted first: each then passes its counts on to its stems once.
    by_word = words.groupBy("word").agg(*tally)
    names = ["toxic0", "both0", "toxic1", "both1"]
    counts = (
        by_word.select(F.explode(keys).alias("key"), *names).filter(F.col("key").isNotNull())
        .groupBy("key").agg(*[F.sum(n).alias(n) for n in names]).filter(F.col("both0") + F.col("both1") >= MIN_COUNT))
    table = counts.toArrow().to_pydict()
    model = ToxicityModel(dict(zip(table["key"], zip(*(table[n] for n in names)))), (0.5, 0.5))
    # The overall rate is that of words, so an average word scores about nothing.
    whole = [(k, c) for k, c in model.counts.items() if not k.endswith("*")]
    model.rates = tuple((sum(c[2 * f] for _, c in whole) + 1) / (sum(c[2 * f + 1] for _, c in whole) + 2) for f in (0, 1))

    shared = spark.sparkContext.broadcast(model)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, toxic, fold in zip(*(batch[c].to_pylist() for c in ("text", "toxic", "fold"))):
                n, segments = shared.value.segments(text, fold)
                found.append({"toxic": toxic, "n": n, "scores": [s for _, _, s in segments]})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("toxic", pa.int32()), ("n", pa.int64()), ("scores", pa.list_(pa.float64()))]))

    seen = sample.mapInArrow(best, "toxic int, n long, scores array<double>").toArrow().to_pylist()
    clean = [max(1, r["n"]) * math.exp(-max(r["scores"], default=0.0)) for r in seen if not r["toxic"]]
    model.chance = 1 / max(1e-9, sum(clean) / len(clean))
    evidence = np.array([sum(e for s in r["scores"] if (e := model.evidence(r["n"], s)) >= LEAST_EVIDENCE) for r in seen])
    toxic = np.array([r["toxic"] for r in seen], dtype=float)
    model.slope, model.intercept = fit_curve(evidence, toxic, np.where(toxic == 1, 1 / rates[1], 1 / rates[0]))
    shared.unpersist()
    model.memo.clear()
    return model


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and passages (character start, end and evidence) of every whole text.

    NULL counts as empty; an empty text has no passages and the lowest score. Repeated rows are each
    scored, other columns ignored, and no rows give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [shared.value.judge(text.as_py()) for text in batch["text"]]
            passages = [[{"start": a, "end": b, "evidence": e} for a, b, e in found] for _, found in judged]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([shared.value.score(e) for e, _ in judged], pa.float64()), pa.array(passages, kind)],
                ["doc_id", "score", "passages"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).mapInArrow(
        judge, "doc_id long, score double, passages array<struct<start:int,end:int,evidence:double>>")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, whose labels are kept for measuring the model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit_on_labels(spark: SparkSession, folder: str, docs: DataFrame) -> ToxicityModel:
    labels = read_table(spark, folder, "labels", ("doc_id", "toxic"))
    return fit(docs, labels.filter(~held_out(F.col("doc_id"))))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with whether its label was held out from learning."""
    docs = read_table(spark, folder, "documents", ("doc_id", "text"))
    return score_documents(docs, fit_on_labels(spark, folder, docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "passages")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without toxic documents; all columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(shared.value.judge(text.as_py() or "")[0]) for text in batch.column(at)]
            yield batch.filter(pa.array([s < TOXIC_FROM for s in scores], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)

"""Mix sources to target weights within a token budget.

Weights are given for a tree of domains, languages and sources. The budget is passed down by
weight. Where a branch has too few tokens, even with every document repeated as often as allowed,
its siblings take over what it leaves, and only what they cannot use goes back to the level above.
Each source then gives whole epochs and a prefix of one more, in an order that a seed shuffles anew
for every epoch.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.byte_bpe import count_tokens
from strata.llm.shared import new_work_folder, read_table, through_file, unused, whole_text

LEVELS = ("domain", "lang", "source")
SLICES = 4096  # parts of a source's shuffled order that are summed before the last one is cut exactly
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Mixture:
    """``weights`` maps paths such as ``("web", "en")`` to their weight among their siblings.

    Paths without a weight count as ``other`` each. With ``by_size`` they count as much together, but
    divide it by the tokens they have, so none is cut back in favour of another. The budget is ``share``
    of all tokens, or ``tokens``.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    other: float = 1.0
    by_size: bool = False
    share: float = 1.0
    tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0


# Web text is the bulk of a corpus; short notes and very long texts are kept to a smaller part.
PRODUCTION = Mixture(weights={("article",): 6.0, ("note",): 2.0, ("book",): 2.0, ("article", "en"): 3.0, ("note", "en"): 3.0, ("book", "en"): 3.0}, by_size=True)


def text_domain(text: Column) -> Column:
    """note, article or book, by length."""
    n = F.length(text)
    return F.when(n < 500, "note").when(n < 20_000, "article").otherwise("book")


def share_out(budget: float, weights: list[float], room: list[float]) -> list[float]:
    """Divide ``budget`` by weight, none above its room; what one cannot take goes to the others."""
    given = [0.0] * len(room)
    open_ = [i for i in range(len(room)) if weights[i] > 0 and room[i] > 0]
    while open_ and budget > 1e-9:
        unit = budget / sum(weights[i] for i in open_)
        full = [i for i in open_ if room[i] <= weights[i] * unit]
        for i in full or open_:
            given[i] = room[i] if full else weights[i] * unit
            budget -= given[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return given


def sibling_weights(siblings: list[tuple[str, ...]], room: Mapping[tuple[str, ...], float], mixture: Mixture) -> list[float]:
    """The weight of each of ``siblings``, which can take ``room``."""
    unstated = [s for s in siblings if s not in mixture.weights]
    size = sum(room.get(s, 0.0) for s in unstated)
    if not mixture.by_size or not size:
        return [mixture.weights.get(s, mixture.other) for s in siblings]
    unit = mixture.other * len(unstated) / size
    return [mixture.weights[s] if s in mixture.weights else unit * room.get(s, 0.0) for s in siblings]


def leaf_budgets(supply: Mapping[tuple[str, ...], int], mixture: Mixture) -> dict[tuple[str, ...], float]:
    """Tokens to take from each leaf, given the tokens it has."""
    if not supply:
        return {}
    room: dict[tuple[str, ...], float] = {}
    children: dict[tuple[str, ...], set[tuple[str, ...]]] = {}
    for leaf, tokens in supply.items():
        for depth in range(len(leaf) + 1):
            # A branch that has no weight cannot use its tokens, so it does not count as room above.
            if all(mixture.weights.get(leaf[:d], mixture.other) > 0 for d in range(depth + 1, len(leaf) + 1)):
                room[leaf[:depth]] = room.get(leaf[:depth], 0) + tokens * mixture.max_epochs
            if depth:
                children.setdefault(leaf[:depth - 1], set()).add(leaf[:depth])
    total = mixture.tokens if mixture.tokens is not None else mixture.share * sum(supply.values())
    budgets, waiting = {}, [((), min(float(total), room.get((), 0.0)))]
    while waiting:
        node, budget = waiting.pop()
        below = sorted(children.get(node, ()))
        if below:
            waiting += zip(below, share_out(budget, sibling_weights(below, room, mixture), [room.get(c, 0.0) for c in below]))
        else:
            budgets[node] = budget
    return budgets


def mix(docs: DataFrame, mixture: Mixture = PRODUCTION, domain: Column | None = None, ranks: str | None = None) -> DataFrame:
    """``docs`` with each row as often as the mixture takes it; no other column changes.

    A row's domain is ``domain``, by default ``text_domain``; NULL names count as ``unknown``. Tokens
    are those of the byte-level BPE with ``ranks`` (as in ``encode_texts``), so texts count alike in every
    script; at least one a document, so empty and NULL texts can be taken too. Rows that tie in the
    shuffled order are taken together. No rows give no rows.
    """
    folder = new_work_folder(docs.sparkSession, "mix")
    names = [F.coalesce(c.cast("string"), F.lit(UNKNOWN)) for c in (domain if domain is not None else text_domain(whole_text()), F.col("lang"), F.col("source"))]
    leaves = docs.select("doc_id", F.struct(*[n.alias(level) for n, level in zip(names, LEVELS)]).alias("leaf"), whole_text().alias("text"))
    sized = through_file(count_tokens(leaves, ranks).select("doc_id", "leaf", F.greatest("n_tokens", F.lit(1)).alias("tokens")), f"{folder}/sizes")
    supply = {tuple(r["leaf"]): r["tokens"] for r in sized.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).toLocalIterator()}
    # Whole tokens: a budget that rounding errors put just below an epoch still takes all of it.
    takes = [(leaf, *divmod(round(budget), supply[leaf])) for leaf, budget in leaf_budgets(supply, mixture).items()]
    plan = docs.sparkSession.createDataFrame(
        takes, "leaf struct<domain:string,lang:string,source:string>, epochs int, rest long")

    def order(epochs: Column) -> Column:
        return F.xxhash64(F.lit(mixture.seed), epochs, F.col("doc_id"))

    # The cut of the last epoch: first the slice of the order where the budget ends, then the row in it.
    ordered = sized.join(plan, "leaf").filter("rest > 0").select("leaf", "rest", "tokens", order(F.col("epochs")).alias("place"))
    ordered = ordered.withColumn("slice", F.shiftright("place", 64 - SLICES.bit_length() + 1))
    so_far = Window.partitionBy("leaf").orderBy("slice")
    slices = ordered.groupBy("leaf", "slice", "rest").agg(F.sum("tokens").alias("sum")).withColumn("before", F.sum("sum").over(so_far) - F.col("sum"))
    last = slices.filter("before < rest and before + sum >= rest").select("leaf", "slice", "before")
    in_slice = Window.partitionBy("leaf").orderBy("place")
    cuts = (
        ordered.join(last, ["leaf", "slice"]).withColumn("reached", F.col("before") + F.sum("tokens").over(in_slice))
        .filter(F.col("reached") - F.col("tokens") < F.col("rest")).groupBy("leaf").agg(F.max("place").alias("cut")))
    plan = through_file(plan.join(cuts, "leaf", "left"), f"{folder}/plan")
    leaf, take, copy = (unused(docs, name) for name in ("taken_leaf", "taken_epochs", "taken_copy"))
    epochs, cut = F.col(f"{take}.epochs"), F.col(f"{take}.cut")
    times = epochs + F.when(order(epochs) <= cut, 1).otherwise(0)
    own = docs.withColumn(leaf, F.struct(*[n.alias(level) for n, level in zip(names, LEVELS)]))
    return (
        own.join(plan.select(F.col("leaf").alias(leaf), F.struct("epochs", "cut").alias(take)), leaf)
        .withColumn(copy, F.explode(F.array_repeat(F.lit(0), times))).drop(leaf, take, copy))


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How often the production mixture takes each document that it uses."""
    docs = read_table(spark, folder, "documents", ("doc_id", "text", "lang", "source"))
    return mix(docs).select("doc_id", "lang", "source", text_domain(whole_text()).alias("domain"))

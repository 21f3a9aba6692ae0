"""Pattern matches with their places in the text, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.llm.shared import bind

MATCHES = "array<struct<start:int,end:int,match:string,before:string,after:string>>"
CONTEXT_CHARS = 40


def running(numbers: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Running sums, or whatever ``join`` makes of two neighbours, by doubling how far back each value reaches.

    ``join`` must give the same however its numbers are grouped. The work is linear for each doubling.
    """
    steps = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda step: step < F.size(numbers))
    return F.aggregate(steps, numbers, lambda done, step: F.transform(
        done, lambda n, i: F.when(i >= step, join(n, F.get(done, i - step))).otherwise(n)))


def touched(spans: Column, others: Column) -> Column:
    """For each of ``spans``, sorted and apart from each other, whether one of ``others`` overlaps it.

    Both are arrays of structs with start and end. All are sorted together, so long arrays take no comparison of all pairs.
    """
    def marked(side: Column, other: bool) -> Column:
        return F.transform(side, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(other).alias("other")))

    far = 1 << 30

    def judged(both: Column) -> Column:
        ends = running(F.transform(both, lambda s: F.when(s["other"], s["end"]).otherwise(-1)), F.greatest)
        starts = F.reverse(running(F.reverse(F.transform(both, lambda s: F.when(s["other"], s["start"]).otherwise(far))), F.least))
        reached = F.struct(ends.alias("ends"), starts.alias("starts"))
        return bind(reached, lambda r: F.transform(both, lambda s, i: F.struct(
            s["other"].alias("other"), ((F.get(r["ends"], i) > s["start"]) | (F.get(r["starts"], i) < s["end"])).alias("touched"))))

    together = F.array_sort(F.concat(marked(spans, False), marked(others, True)))
    return F.transform(F.filter(bind(together, judged), lambda s: ~s["other"]), lambda s: s["touched"])


def located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` from left to right (``MATCHES``), in code points, ends exclusive.

    ``before`` and ``after`` hold up to ``CONTEXT_CHARS`` characters between neighbouring matches.
    """
    def place(matches: Column) -> Column:
        return bind(F.split(text, pattern, -1), lambda gaps: bind(
            bind(F.transform(matches, lambda match, i: F.length(F.get(gaps, i)) + F.length(match)), lambda widths: running(widths, lambda a, b: a + b)),
            lambda ends: F.transform(matches, lambda match, i: F.struct(
                (F.get(ends, i) - F.length(match)).alias("start"), F.get(ends, i).alias("end"), match.alias("match"),
                F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS)).alias("after")))))

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda matches: F.when(
        F.size(matches) > 0, place(matches)).otherwise(F.array().cast(MATCHES)))

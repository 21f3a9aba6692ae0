"""Document fingerprints by winnowing.

Every run of ``GRAM`` words is hashed. Of every ``WINDOW`` neighbouring hashes the smallest is kept,
the rightmost one on ties, together with its position. Two texts that share a passage of at least
``GRAM + WINDOW - 1`` words therefore always share a kept hash, and its positions say where the
passage stands in each. Runs and windows that reach past the last word are cut off there, so short
texts have fingerprints as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import bind, whole_text, words_of

GRAM = 5
WINDOW = 8
# A hash and its word position, counted backwards from POSITIONS, share one number: the smaller of
# two numbers is then the smaller hash and, on ties, the later position.
POSITIONS = (1 << 31) - 1


def _runs(text: Column, gram: int) -> Column:
    """One number per word: the hash of the run that it begins, above the word's reversed position."""
    hashed = F.transform(words_of(text), lambda word: F.xxhash64(word))
    return bind(hashed, lambda all_words: F.transform(all_words, lambda word, i: F.xxhash64(
        word, *[F.get(all_words, i + k) for k in range(1, gram)]).bitwiseAND(~POSITIONS).bitwiseOR(F.lit(POSITIONS) - i)))


def _window_minima(numbers: Column, window: int) -> Column:
    """The distinct minima of each ``window`` neighbours, by doubling the reach of a running minimum."""
    def least_within(step: int) -> Callable[[Column], Column]:
        return lambda numbers: F.transform(numbers, lambda n, i: F.least(n, F.get(numbers, i + step)))

    reach = 1
    while reach < window:
        step = min(reach, window - reach)
        numbers = bind(numbers, least_within(step))
        reach += step
    return F.array_distinct(numbers)


def marks(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The kept hashes of ``text`` as an array of numbers in text order; none for an empty text.

    Each number is a hash and a word position: see ``mark_hash`` and ``mark_position``.
    """
    return F.when(text != "", _window_minima(_runs(text, gram), window)).otherwise(F.array().cast("array<bigint>"))


def mark_hash(mark: Column) -> Column:
    return mark.bitwiseAND(~POSITIONS)


def mark_position(mark: Column) -> Column:
    return (F.lit(POSITIONS) - mark.bitwiseAND(POSITIONS)).cast("int")


def likeness(left: Column, right: Column) -> Column:
    """Shared part (0 to 1) of the distinct hashes of two arrays of marks; 1 if both are empty."""
    sides = F.struct(*[F.array_distinct(F.transform(side, mark_hash)).alias(name) for name, side in (("a", left), ("b", right))])
    return bind(sides, lambda s: bind(F.size(F.array_intersect(s["a"], s["b"])), lambda shared: F.when(
        F.size(s["a"]) + F.size(s["b"]) == 0, F.lit(1.0)).otherwise(shared / (F.size(s["a"]) + F.size(s["b"]) - shared))))


def as_text(fingerprint: Column) -> Column:
    """The marks in hexadecimal, separated by spaces."""
    return F.array_join(F.transform(fingerprint, lambda mark: F.hex(mark)), " ")


def fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """doc_id and marks (array of hash and position) of every whole text.

    Equal texts have equal marks. NULL counts as the empty text, which has none. Repeated rows are
    each reported, other columns ignored, and no rows give no rows.
    """
    return docs.select("doc_id", F.transform(marks(whole_text(), gram, window), lambda mark: F.struct(
        mark_hash(mark).alias("hash"), mark_position(mark).alias("position"))).alias("marks"))

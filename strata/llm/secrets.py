"""Secrets in texts, with a random forest that removes false positives.

Candidates are long runs of letters, digits and key characters that hold a digit, and every value
assigned to a key word, whatever it is made of. A forest trained on labelled findings judges each by its length, how its characters change kind, how much of it is
made of common words, whether it stands in a path, and the words next to it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.located import located
from strata.llm.shared import whole_text

KEY_WORDS = "password|passwd|pwd|secret|token|key|apikey|api_key|credential|auth|bearer"
LONG_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}+=*"
# The first look back is cheap and rules out most places.
_AFTER_KEY = rf"""(?<=[=:>]\s{{0,20}}["'`]{{0,3}})(?<=(?i:{KEY_WORDS})["'`]?\s{{0,20}}[=:]{{1,2}}>?\s{{0,20}}["'`]{{0,3}})"""
_QUOTED = "|".join(rf"(?<={q})(?:[^{q}\\\r\n]|\\.)++(?={q})" for q in "\"'`")
# Without quotes a value ends at white space, less the punctuation before it, or where the next assignment begins.
_BARE = r"""(?!["'`\s]|(?<=[=:])[=:>])(?:(?![.,;:)\]}>"'`]{0,8}+(?:\s|$)|[,;&]\s?["'`]?[\w-]{1,40}+["'`]?[=:])\S)++"""
CANDIDATE = f"{_AFTER_KEY}(?:{_QUOTED}|{_BARE})|{LONG_RUN}"
PATH_WORDS = "http|https|url|href|src|path|file|commit|sha|checksum|md5"
DICTIONARY_WORDS = 500
SAMPLE_ROWS = 20_000
TREES, DEPTH, SEED = 20, 6, 7
SECRET_FROM = 0.5
FEATURES = ("length", "changes", "digits", "upper", "hexadecimal", "coverage", "slashes", "in_path", "assigned",
            "quoted", "key_word", "path_word")


def common_words(docs: DataFrame, n: int = DICTIONARY_WORDS) -> list[str]:
    """The ``n`` most frequent words of four to twelve letters, counted over all texts."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(whole_text()), F.lit(r"(?<![a-z])[a-z]{4,12}+"), F.lit(0))).alias("word"))
    top = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "word").limit(n)
    return [r["word"] for r in top.collect()]


def candidates(docs: DataFrame) -> DataFrame:
    """doc_id, start, end, match, before and after of every candidate; NULL texts have none."""
    return docs.select("doc_id", F.explode(located(whole_text(), CANDIDATE)).alias("found")).select("doc_id", "found.*")


def with_features(found: DataFrame, words: list[str]) -> DataFrame:
    """``found`` with one number per name in ``FEATURES``."""
    match, length = F.col("match"), F.length("match")

    def share(pattern: str) -> Column:
        return (length - F.length(F.regexp_replace(match, pattern, ""))) / length

    neighbour = F.lower(F.regexp_extract("before", r"([\p{L}_]+)[^\p{L}_]*$", 1))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(match, "[a-z]+", "a"), "[A-Z]+", "b"), "[0-9]+", "c")
    known = F.regexp_replace(F.lower(match), "|".join(sorted(words, key=lambda w: (-len(w), w))), "") if words else F.lower(match)
    values = (
        length, F.length(kinds) / length, share("[0-9]"), share("[A-Z]"), match.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"),
        (length - F.length(known)) / length, F.length(F.regexp_replace(match, "[^/]", "")), F.col("before").rlike(r"[/\\.]$"),
        F.col("before").rlike(r"""[=:]\s*["']?$"""), F.col("before").rlike("""["']$"""), neighbour.rlike(f"(?:{KEY_WORDS})$"),
        neighbour.rlike(f"^(?:{PATH_WORDS})$"))
    return found.withColumns({name: value.cast("double") for name, value in zip(FEATURES, values)})


_ASSEMBLER = {"inputCols": list(FEATURES), "outputCol": "features"}


def train(findings: DataFrame, words: list[str], sample_rows: int = SAMPLE_ROWS) -> RandomForestClassificationModel:
    """A forest from findings (columns of ``candidates`` and ``is_secret`` 0 or 1), about ``sample_rows`` of them."""
    n = findings.count()
    order = F.pmod(F.xxhash64("doc_id", "start"), F.lit(1 << 20)) / float(1 << 20)
    sample = with_features(findings.filter(order < sample_rows / max(1, n)), words).withColumn("label", F.col("is_secret").cast("double"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, labelCol="label")
    return forest.fit(VectorAssembler(**_ASSEMBLER).transform(sample).select("features", "label"))


def find_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Every candidate in every whole text: doc_id, start, end, score, is_secret and match_sha256.

    The candidate itself is not repeated. Without findings of both labels nothing can be ruled out,
    and all candidates count as secrets. Texts without candidates have no row; repeated rows have
    theirs repeated; other columns are ignored.
    """
    words = common_words(docs)
    scored = with_features(candidates(docs), words)
    labels = findings.agg(F.min("is_secret"), F.max("is_secret")).first()
    if tuple(labels) == (0, 1):
        model = train(findings, words)
        scored = model.transform(VectorAssembler(**_ASSEMBLER).transform(scored)).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    else:
        scored = scored.withColumn("score", F.lit(1.0))
    return scored.select("doc_id", "start", "end", "score", (F.col("score") >= SECRET_FROM).cast("int").alias("is_secret"),
                         F.sha2("match", 256).alias("match_sha256"))

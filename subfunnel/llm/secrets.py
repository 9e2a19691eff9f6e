"""Secrets in texts, with a random forest that removes false positives.

Any long run of key-like characters is a candidate, and so is any value, however short,
that is assigned to a name such as ``password`` or ``token``. The forest judges it by
its length, its changes between character classes, how much of it common words cover, the
path it comes from and the words around it. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATE = "[A-Za-z0-9+/_=-]{16,}"
_NAME = (
    r"(?i)(?:passw(?:or)?d|passphrase|pwd|secret|token|credential|(?:api|access|private)[_-]?key)[\w-]*"
    r"""["'\])]*\s*""")
_SIGN = r"""[:=]+>?\s*["'(]*"""
#: A name that secrets are assigned to, up to where the value starts.
ASSIGNMENT = _NAME + _SIGN
#: A value after a tab, without the punctuation that follows it.
_VALUE = r"""\t[^\s"'`;&<>]*[^\s"'`;&<>,.:)\]}]"""
#: Labelled findings to learn from, about.
TRAIN_FINDINGS = 20_000
DICTIONARY_WORDS = 200
_TREES, _DEPTH = 30, 8
_CONTEXT_BUCKETS = 64


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Every candidate in the whole ``text``: ``doc_id``, ``path``, ``word`` (its place
    among the words), ``candidate``, the words ``before_2``, ``before`` and ``after``, and
    ``assigned``, whether a name such as ``password`` stands before it. Null and empty texts
    have none."""
    names = F.col("text").rlike(ASSIGNMENT)
    words = docs.where(F.col("text").rlike(CANDIDATE) | names).select(
        "doc_id", F.col(path).cast("string").alias("path"), F.split("text", r"[\x20\x09-\x0D]+").alias("words"), names.alias("names"))
    at = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    up_to = lambda i: F.concat_ws(" ", at(i - 2), at(i - 1), at(i))
    hits = F.filter(F.sequence(F.lit(0), F.size("words") - 1),
                    lambda i: at(i).rlike(CANDIDATE) | (F.col("names") & up_to(i).rlike(ASSIGNMENT)))
    word = F.col("word")
    # The word follows the name and sign that may end the words before it. A tab takes the
    # place of each name with a sign; a name without one is cut off at the space.
    name = F.regexp_extract(F.concat_ws(" ", at(word - 2), at(word - 1)), f"{_NAME}(?:{_SIGN})?$", 0)
    marked = F.regexp_replace(F.regexp_replace(F.concat_ws(" ", name, at(word)), ASSIGNMENT, "\t"), "(?s)^.* ", "")
    found = words.select("*", F.explode(hits).alias("word")).select(
        "doc_id", "path", "word", at(word - 2).alias("before_2"), at(word - 1).alias("before"), at(word + 1).alias("after"),
        F.explode(F.regexp_extract_all(marked, F.lit(f"{_VALUE}|{CANDIDATE}"), F.lit(0))).alias("found"))
    return found.select("*", F.ltrim("found", F.lit("\t")).alias("candidate"), F.col("found").startswith("\t").alias("assigned")).drop("found")


def common_words(docs: DataFrame) -> list[str]:
    """The most frequent words of three to eight letters in all texts, in lower case."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{3,8}\b"), F.lit(0))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return [r.word for r in top.collect()]


def _features(dictionary: list[str]) -> dict[str, Column]:
    found = F.col("candidate")
    length = F.length(found).cast("double")
    known = "|".join(map(re.escape, sorted(dictionary, key=lambda w: (-len(w), w)))) or "(?!)"
    bucket = lambda c: F.pmod(F.xxhash64(F.lower(F.regexp_replace(c, r"[^\w=:]+", ""))), F.lit(_CONTEXT_BUCKETS)).cast("double")
    return {
        "length": length,
        "transitions": F.regexp_count(found, F.lit("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])")) / length,
        "digits": F.regexp_count(found, F.lit("[0-9]")) / length,
        "covered": 1 - F.length(F.regexp_replace(F.lower(found), known, "")) / length,
        "path_bucket": bucket(F.coalesce("path", F.lit(""))),
        "before_2_bucket": bucket(F.col("before_2")), "before_bucket": bucket(F.col("before")), "after_bucket": bucket(F.col("after")),
    }


def train_forest(labelled: DataFrame, dictionary: list[str]) -> PipelineModel | None:
    """From candidates with a ``secret`` column (true or false). Rows without a label are
    left out; about ``TRAIN_FINDINGS`` rows are used. Without labelled rows there is no
    forest."""
    known = labelled.where("secret is not null")
    n = known.count()
    if not n:
        return None
    share = min(1.0, TRAIN_FINDINGS / n)
    chosen = known.where(F.pmod(F.xxhash64("candidate", "word"), F.lit(1 << 30)) < share * (1 << 30))
    rows = chosen.select(F.col("secret").cast("double").alias("label"), *[c.alias(n) for n, c in _features(dictionary).items()])
    forest = RandomForestClassifier(numTrees=_TREES, maxDepth=_DEPTH, seed=4, probabilityCol="votes", rawPredictionCol="raw")
    return Pipeline(stages=[VectorAssembler(inputCols=list(_features(dictionary)), outputCol="features"), forest]).fit(rows)


def likely_secrets(
    found: DataFrame, forest: PipelineModel | None, dictionary: list[str], least: float = 0.5,
) -> DataFrame:
    """The candidates that the forest takes for secrets, with their ``probability``. Without a
    forest every candidate stays, and its probability is null."""
    if forest is None:
        return found.withColumn("probability", F.lit(None).cast("double"))
    judged = forest.transform(found.withColumns(_features(dictionary)))
    probability = F.get(vector_to_array("votes"), F.lit(1))
    return judged.withColumn("probability", F.coalesce(probability, F.lit(0.0))).where(F.col("probability") >= least).select(
        *found.columns, "probability")

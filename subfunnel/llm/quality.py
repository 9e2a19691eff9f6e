"""Quality rules whose cutoffs come with a guarantee on good documents.

Every rule compares one property of a text with a ladder of cutoffs, from loose to
strict. All rules are tightened together, a step at a time, and labelled documents held
out for this decide how far: a step is certified when an exact binomial test shows that,
in its stratum, the rules together reject less than ``MAX_FALSE_REJECTION`` of the good
documents. Steps are tested from loose to strict, stopping at the first that fails. So
with probability ``CONFIDENCE`` the rules reject at most ``MAX_FALSE_REJECTION`` of a
stratum's good documents, and 299 good documents are enough to certify a step.

A rule that doesn't suit a stratum, such as word length where words aren't spaced, would
stop all others at the first step. Documents without a label show which rules to leave
out, so that the choice doesn't depend on the documents that the test counts.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subfunnel.llm.frames import corpus_table, group_key, text_results
from subfunnel.llm.quality_stats import STATISTICS, measure
from subfunnel.sources.storage import cut_lineage

MAX_FALSE_REJECTION = 0.01
CONFIDENCE = 0.95
#: A looser step is preferred while it still catches this share of the bad documents
#: that the strictest certified step catches.
ENOUGH = 0.98
#: A rule is left out where its loosest cutoff rejects more than this share of a
#: stratum's documents without a label.
UNSUITED = 0.5

#: Property, and its cutoffs from loose to strict; a text fails a cutoff by exceeding it.
RULES = {
    "symbols_per_char": [0.5, 0.35, 0.25, 0.18, 0.12, 0.08, 0.05, 0.03, 0.02, 0.01],
    "chars_per_word": [20, 15, 12, 10, 9, 8, 7.5, 7, 6.5, 6],
    "words_per_char": [1, 0.7, 0.5, 0.4, 0.35, 0.3, 0.28, 0.26, 0.24, 0.22],
    "dup_lines_per_word": [0.5, 0.3, 0.2, 0.15, 0.1, 0.08, 0.06, 0.04, 0.03, 0.02],
}


def _first_failed(statistics: str) -> Column:
    """By rule, the loosest cutoff that a text fails, counted from 1; one past the last
    if it fails none."""
    s = {name: F.col(f"{statistics}.{name}").cast("double") for name in STATISTICS}
    words, chars = F.greatest(s["n_words"], F.lit(1.0)), F.greatest(s["word_chars"], F.lit(1.0))
    values = {
        "symbols_per_char": s["n_symbols"] / chars,
        "chars_per_word": s["word_chars"] / words,
        "words_per_char": s["n_words"] / chars,
        "dup_lines_per_word": s["n_dup_lines"] / words,
    }
    return F.array(*[1 + sum((values[r] <= c).cast("int") for c in cutoffs) for r, cutoffs in RULES.items()])


def _binomial_at_most(k: int, n: int, p: float) -> float:
    """Probability of at most k successes in n draws, each with probability p."""
    log = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
           for i in range(k + 1)]
    return min(1.0, math.fsum(map(math.exp, log)))


@F.pandas_udf(T.BooleanType())
def _certified(rejected: pd.Series, good: pd.Series) -> pd.Series:
    """Whether so few rejections refute a false rejection rate above the limit."""
    limit, level = MAX_FALSE_REJECTION, 1 - CONFIDENCE
    # From the expected count on, the tail is far above any useful level.
    return pd.Series([k < n * limit and _binomial_at_most(k, n, limit) <= level
                      for k, n in zip(rejected.astype(int), good.astype(int), strict=True)], dtype=bool)


def text_statistics() -> Column:
    """A struct of the text's statistics."""
    return text_results(F.col("text"), ", ".join(f"{s} long" for s in STATISTICS), lambda: measure)


def measured_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, content, statistics) of every document; ``content`` is equal for equal
    texts. Stored, so that each text is measured once."""
    return cut_lineage(docs.select("doc_id", "lang", F.xxhash64("text").alias("content"), text_statistics().alias("statistics")))


def certified_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The cutoffs that labelled documents allow, one row per stratum.

    ``measured`` has ``doc_id``, the stratum column, ``content`` and ``statistics``;
    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Copies of a text count once in
    a stratum, as the test needs independent draws; a text labelled both ways counts as
    good. Labels without a document, or with a null id or quality, are left out. The
    result has ``stratum_key`` and ``steps``: for each rule the position of the
    cutoff to apply, counted from 1, or null where the rule is left out. Strata without a
    certified step have no row.
    """
    quality = labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("good")).where("good is not null")
    compared = measured.join(quality, "doc_id", "left").select(
        group_key(stratum).alias("stratum_key"), "content", "good", _first_failed("statistics").alias("failed"))
    suited = compared.where("good is null").groupBy("stratum_key").agg(
        F.array(*[F.avg((F.col("failed")[i] == 1).cast("int")) <= UNSUITED for i in range(len(RULES))]).alias("suited"))
    every_rule = F.array(*[F.lit(True)] * len(RULES))
    texts = compared.where("good is not null").groupBy("stratum_key", "content").agg(
        F.max("good").alias("good"), F.first("failed").alias("failed"))
    labelled = texts.join(F.broadcast(suited), "stratum_key", "left").select(
        "stratum_key", "good", F.coalesce("suited", every_rule).alias("suited"), "failed",
    ).withColumn("failed", F.array_min(F.zip_with("failed", "suited", lambda step, used: F.when(used, step))))
    steps = range(1, 1 + max(map(len, RULES.values())))
    count = lambda j, good: F.count_if((F.col("failed") <= j) & (F.col("good") == good))
    counted = labelled.groupBy("stratum_key", "suited").agg(
        F.count_if("good").alias("n_good"),
        F.array(*[F.struct(count(j, True).alias("good"), count(j, False).alias("bad")) for j in steps]).alias("rejects"),
    )
    tested = counted.select("stratum_key", "suited", "n_good", F.posexplode("rejects").alias("step", "rejects")).select(
        "stratum_key", "suited", (F.col("step") + 1).alias("step"), "rejects.bad",
        _certified("rejects.good", "n_good").alias("passes"),
    )
    ladder = Window.partitionBy("stratum_key")
    allowed = tested.withColumn("all_pass", F.min("passes").over(ladder.orderBy("step"))).where("all_pass")
    best = allowed.withColumn("most", F.max("bad").over(ladder))
    chosen = best.where((F.col("most") > 0) & (F.col("bad") >= ENOUGH * F.col("most")))
    chosen = chosen.groupBy("stratum_key", "suited").agg(F.min("step").alias("step"))
    return chosen.select("stratum_key", F.transform("suited", lambda used: F.when(used, F.col("step"))).alias("steps"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or more than 30% of them in repeated 8-word
    runs. ``kept``: false for those and for texts that fail a certified cutoff of their
    stratum. A stratum without certified cutoffs loses only texts that fail the base, as do
    null and empty texts, which have no words.
    """
    n_words, repeated = F.col("statistics.n_words"), F.col("statistics.n_repeat_words")
    first_failed, fails = _first_failed("statistics"), F.lit(False)
    for rule in range(len(RULES)):
        fails |= F.coalesce(first_failed[rule] <= F.col("steps")[rule], F.lit(False))
    return (
        measured.withColumn("stratum_key", group_key(stratum))
        # A stratum has cutoffs only with hundreds of labelled documents, so these are few.
        .join(F.broadcast(cutoffs), "stratum_key", "left")
        .withColumn("base_failed", (n_words < 20) | (100 * repeated > 30 * n_words))
        .withColumn("kept", ~F.col("base_failed") & ~fails)
        .drop("stratum_key", "steps")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document: ``doc_id``, the five statistics,
    ``base_failed`` and ``kept``."""
    measured = measured_documents(corpus_table(spark, folder, "documents"))
    cutoffs = certified_cutoffs(measured, corpus_table(spark, folder, "labels"))
    return judge(measured, cutoffs).select("doc_id", "statistics.*", "base_failed", "kept")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their columns as they are."""
    cutoffs = cut_lineage(certified_cutoffs(measured_documents(docs), labels))
    # Measured again, which costs less than joining the verdicts to whole documents.
    inputs = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "lang", "text")
    judged = judge(inputs.select("document", "lang", text_statistics().alias("statistics")), cutoffs)
    return judged.where("kept").select("document.*")

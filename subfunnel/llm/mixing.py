"""Mixing sources to target weights along a training run.

Each source gets a share of all words by its weight, at most ``MOST_REPEATS`` times its
own size. A schedule says how a source's weight changes during training: its demand for
words up to time t (0 start, 1 end) is the integral of that weight. A document's place in
its source's supply of words, inverted through this demand, is its training position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subfunnel.llm.frames import corpus_table, group_key
from subfunnel.sources.storage import cut_lineage

#: By source in code point order, repeating.
WEIGHTS = [5, 2, 1]
#: How a source's weight changes, by the same order: from 1 + x at the start to 1 - x at
#: the end, relative to its mean. Heavy sources come more towards the end.
EASING = [-0.5, 0.0, 0.5]
MOST_REPEATS = 3
#: Documents of a source are ordered in this many pieces, so no task holds a whole source.
PIECES = 1024


def text_size(column: str = "text") -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame) -> DataFrame:
    """Size, target and easing of each source, from rows with ``source`` and ``size``.

    All targets add up to the size of all rows. A null source is a source of its own, the
    last in order. Works on one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (place % len(values) + 1).cast("int"))
    sources = sources.select(
        group_key("source").alias("source_key"), "source_size",
        pick([float(w) for w in WEIGHTS]).alias("weight"), pick(EASING).alias("easing"),
    ).withColumn("limit", MOST_REPEATS * F.col("source_size").cast("double"))
    # Sources reach their limit in the order of limit / weight. A source is full if what
    # those before it leave, shared among the rest by weight, reaches its limit.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shared = sources.withColumn("per_weight", left / rest)
    full = F.col("per_weight") * F.col("weight") >= F.col("limit")
    level = F.max(F.when(~full, F.col("per_weight"))).over(everything)
    return shared.select(
        "source_key", "source_size", "easing",
        F.when(full, F.col("limit")).otherwise(level * F.col("weight")).alias("target"))


def training_positions(sized: DataFrame) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``positions`` to rows that have ``doc_id``,
    ``source`` and ``size``.

    ``positions`` holds the training time (0 to 1) of every copy that the mix takes: none
    if the source's target is met before the row's turn, at most ``MOST_REPEATS``. Each
    source's copies add up to its target but for half a document. The order within a
    source follows a hash of ``doc_id``, so reruns agree.
    """
    mark = F.xxhash64(F.col("doc_id"), F.lit(5))
    keyed = sized.withColumns({"source_key": group_key("source"), "mark": mark, "piece": F.pmod(mark, F.lit(PIECES))})
    pieces = keyed.groupBy("source_key", "piece").agg(F.sum("size").alias("piece_size"))
    earlier = Window.partitionBy("source_key").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("source_key", "piece", F.coalesce(F.sum("piece_size").over(earlier), F.lit(0)).alias("offset"))
    table = pieces.join(source_targets(sized), "source_key")

    before = Window.partitionBy("source_key", "piece").orderBy("mark", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = keyed.withColumn("within", F.coalesce(F.sum("size").over(before), F.lit(0))).join(table, ["source_key", "piece"])
    middle = F.col("offset") + F.col("within") + F.col("size") / 2

    def position(copy: Column) -> Column:
        share = (middle + copy * F.col("source_size")) / F.col("target")
        start = 1 + F.col("easing")
        return 2 * share / (start + F.sqrt(F.greatest(start * start - 4 * F.col("easing") * share, F.lit(0.0))))

    copies = F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))
    taken = F.filter(copies, lambda c: (F.col("target") > 0) & (middle + c * F.col("source_size") <= F.col("target")))
    return placed.withColumn("positions", F.transform(taken, position)).drop(
        "source_key", "mark", "piece", "offset", "within", "easing")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document, in training order: ``doc_id``, ``size``,
    ``source_size``, ``target``, ``taken`` (words, repeats counted) and ``positions``."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "source", text_size().alias("size"))
    placed = training_positions(cut_lineage(docs))
    return placed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"), "positions",
    ).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents in training order, with their columns as they are: one row for each
    copy that the mix takes. Documents without words stay, once, at the end."""
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "doc_id", "source", text_size().alias("size"))
    placed = training_positions(sized)
    positions = F.when(F.col("size") == 0, F.array(F.lit(1.0))).otherwise(F.col("positions"))
    return placed.select("document", F.explode(positions).alias("position")).orderBy("position").select("document.*")

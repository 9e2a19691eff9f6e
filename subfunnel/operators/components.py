"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subfunnel.sources.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``component``, its smallest node.

    ``links`` has two columns of one type; direction, repeats and links of a node to
    itself don't matter, and a link with a null end is left out. A node with no link to
    another is not in the result.

    Alternates two steps until nothing changes: first every node links its larger
    neighbours to the smallest node it knows, then its smaller ones. This settles in a
    number of rounds that grows with the logarithm of the number of nodes, however long
    the chains are. Each round is stored in the shared checkpoint folder.
    """
    one, other = links.columns
    pairs = links.where(F.col(one) != F.col(other)).select(
        F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).distinct()
    pairs = cut_lineage(pairs)
    state = None
    while True:
        digest = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        found = pairs.agg(F.count("*"), digest).first()
        if found == state:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                pairs.select("low", "low").distinct())
        state = found
        pairs = cut_lineage(_link_smaller(_link_larger(pairs)))


def _link_larger(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("high").alias("node"), F.col("low").alias("next")).union(pairs.select("low", "high"))
    least = both.groupBy("node").agg(F.min("next").alias("least"))
    return both.where("next > node").join(least, "node").select(
        F.col("next").alias("high"), F.least("least", "node").alias("low")).distinct()


def _link_smaller(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("high").agg(F.min("low").alias("least"))
    moved = pairs.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", "least")).distinct()

"""Finding damaged records between two replicas of web archives.

Every record is hashed. Hashes of the records in one range of byte offsets are hashed
together in offset order, ranges are joined into larger ones, and so on up to one root per
archive. Archives whose roots agree are done. In the others only the branches that
differ are followed down to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subfunnel.sources.storage import cut_lineage

#: Bytes of an archive in the smallest range, and ranges that make the next larger one.
RANGE_BYTES, FAN = 1 << 16, 16
#: Levels of ranges below the root: the largest hold 4 GiB. Longer archives have more of
#: those under their root.
LEVELS = 5


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """Hash tree of each archive and replica, from the records (level 0) to the roots.

    ``records`` has ``replica``, ``archive``, ``offset`` and ``record`` (text or bytes).
    Each level has ``replica``, ``archive``, ``node`` (offset, or number of the range) and
    ``hash``; all but the root level have ``parent``, the node above. Records that share an
    offset are hashed together.
    """
    owner = ["replica", "archive"]
    above = lambda level: F.floor(F.col("node") / (RANGE_BYTES if level == 0 else FAN)) if level < LEVELS else F.lit(0)
    hashed = records.select(
        "replica", F.coalesce("archive", F.lit("")).alias("archive"), F.coalesce("offset", F.lit(-1)).cast("long").alias("node"),
        F.coalesce(F.sha2(F.col("record").cast("binary"), 256), F.lit("")).alias("hash"))
    parts = F.array_join(F.array_sort(F.collect_list("hash")), "")
    rows = hashed.groupBy(*owner, "node").agg(F.when(F.count("*") > 1, F.sha2(parts, 256)).otherwise(F.max("hash")).alias("hash"))
    levels = []
    for level in range(LEVELS + 1):
        stored = cut_lineage(rows.withColumn("parent", above(level).cast("long")))
        levels.append(stored)
        ordered = F.array_sort(F.collect_list(F.struct("node", "hash")))
        joined = F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["node"].cast("string"), x["hash"])), ",")
        rows = stored.groupBy(*owner, F.col("parent").alias("node")).agg(F.sha2(joined, 256).alias("hash"))
    return [*levels, rows]


def damaged_records(one: DataFrame, other: DataFrame) -> DataFrame:
    """Records that differ between two replicas: ``archive``, ``offset``, ``status``
    (``changed``, ``only in one``, ``only in other``) and both hashes.

    Both have ``archive``, ``offset`` and ``record``. A null archive counts as an empty
    name, a null offset as -1 and a null record as a value of its own.
    """
    columns = ["archive", "offset", "record"]
    both = one.select(F.lit("one").alias("replica"), *columns).union(other.select(F.lit("other"), *columns))
    suspect = None
    for level in reversed(merkle_levels(both)):
        if suspect is not None:
            level = level.join(suspect, ["archive", "parent"], "left_semi")
        hashes = [F.max(F.when(F.col("replica") == name, F.col("hash"))).alias(f"hash_{name}") for name in ("one", "other")]
        differing = level.groupBy("archive", "node").agg(*hashes).where(~F.col("hash_one").eqNullSafe(F.col("hash_other")))
        suspect = differing.select("archive", F.col("node").alias("parent"))
    status = F.when(F.col("hash_other").isNull(), "only in one").when(F.col("hash_one").isNull(), "only in other")
    return differing.select("archive", F.col("node").alias("offset"), status.otherwise("changed").alias("status"), "hash_one", "hash_other")

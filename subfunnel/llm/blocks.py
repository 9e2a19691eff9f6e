"""Comparing the members of groups pairwise, with groups of any size split over tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(members: DataFrame, group: str, member: str, weight: str, most: int) -> DataFrame:
    """Deals the members of each group into blocks so that every two blocks meet.

    Adds ``low``, ``high`` and ``block``: rows that share the group, ``low`` and ``high``
    belong into one task, whose weights add up to about ``most``. A small group is one
    task; in a large one each member is repeated for every other block.
    """
    blocks = members.groupBy(group).agg(F.ceil(2 * F.sum(weight) / most).cast("int").alias("blocks"))
    alone = F.col("blocks") <= 2
    partners = F.when(alone, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.greatest(F.col("blocks"), F.lit(1)) - 1))
    block = F.when(alone, F.lit(0)).otherwise(F.pmod(F.xxhash64(member), F.greatest(F.col("blocks"), F.lit(1))).cast("int"))
    placed = members.join(blocks, group).withColumn("block", block).withColumn("partner", F.explode(partners))
    return placed.withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}).drop(
        "blocks", "partner")


def map_groups(rows: DataFrame, keys: list[str], compare: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Applies ``compare`` to the rows of every group. Only one group is held at a time
    beside the batch being read, so there may be very many small groups."""
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            fresh = np.zeros(batch.num_rows, bool)
            for key in keys:
                column = batch.column(names.index(key)).to_numpy(zero_copy_only=False)
                fresh[1:] |= column[1:] != column[:-1]
                fresh[0] |= bool(waiting) and waiting[-1].column(names.index(key))[-1].as_py() != column[0]
            cuts = [0, *np.flatnonzero(fresh[1:]) + 1, batch.num_rows]
            for i, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if waiting and (i or fresh[0]):
                    yield from done(waiting)
                    waiting = []
                waiting.append(batch.slice(start, end - start))
        if waiting:
            yield from done(waiting)

    def done(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sum(p.num_rows for p in parts) > 1:
            yield from compare(pa.Table.from_batches(parts)).to_batches()

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def plain(column: pa.ChunkedArray) -> pa.Array:
    """The column as one array."""
    return column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)

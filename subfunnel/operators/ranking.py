"""Numbering rows within groups.

Two tools, chosen by what the caller needs:

* :func:`sequence` numbers every row, spreading a group over its days.
* :func:`latest_flag` marks the first row of each group. It is an aggregate (partial
  aggregation runs before the shuffle) plus a join on the row's own unique key, so a
  group holding a large share of all rows never lands on one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def sequence(
    df: DataFrame, group: str, day: Column, order: list[Column], name: str,
    newest_first: bool = False, total: str | None = None,
) -> DataFrame:
    """Add ``name`` = position of the row in its group under ``order``, from 1, and
    ``total`` = rows of the group if asked for.

    ``order`` must end with a unique key and begin with what ``day`` is taken from, so
    that all rows of one day stand together; NULL days come first with ``newest_first``
    and last otherwise. Rows are numbered within their day and moved on by the rows of
    the days before it, so a large group is spread over its days. NULL groups are one
    group.
    """
    dated = df.withColumn("_day", day)
    days = dated.groupBy(F.col(group).alias("_group"), F.col("_day").alias("_of")).agg(F.count(F.lit(1)).alias("_rows"))
    by_day = Window.partitionBy("_group").orderBy(F.desc_nulls_first("_of") if newest_first else F.asc_nulls_last("_of"))
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = days.withColumns({
        "_before": F.sum("_rows").over(by_day) - F.col("_rows"), "_total": F.sum("_rows").over(whole)}).drop("_rows")
    numbered = dated.withColumn("_within", F.row_number().over(Window.partitionBy(group, "_day").orderBy(*order)))
    match = F.col(group).eqNullSafe(F.col("_group")) & F.col("_day").eqNullSafe(F.col("_of"))
    return numbered.join(days, match).select(
        *df.columns, (F.col("_before") + F.col("_within")).alias(name), *([F.col("_total").alias(total)] if total else []))


def latest_flag(
    df: DataFrame, group: str, order: list[Column], row_key: str, name: str,
    null_group_is_group: bool = False,
) -> DataFrame:
    """Add boolean ``name``: whether the row ranks first in its ``group``, i.e. has the
    largest ``order`` values (later columns break ties) and then the largest
    ``row_key``.

    ``row_key`` must identify rows; the first row's key is found by a ``max`` over a
    struct of ``order + [row_key]`` and joined back on ``row_key``. Rows whose group
    is NULL get NULL unless ``null_group_is_group``, where all NULL groups form one
    group.
    """
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    top = F.max(F.struct(*fields, F.col(row_key).alias("_k")))
    tops = df.groupBy(F.col(group).alias("_g")).agg(top.alias("_top"))
    if not null_group_is_group:
        tops = tops.where(F.col("_g").isNotNull())
    firsts = tops.select(F.col("_top._k").alias("_first_key"), F.col("_g"))
    # Joined on the row key alone, so the join is as evenly spread as the keys are.
    marked = df.join(firsts, df[row_key] == firsts["_first_key"], "left")
    flag = marked["_first_key"].isNotNull() & F.col(group).eqNullSafe(F.col("_g"))
    if not null_group_is_group:
        flag = F.when(F.col(group).isNotNull(), flag)
    return marked.withColumn(name, flag).drop("_first_key", "_g")


def union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)

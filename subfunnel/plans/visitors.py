"""Distinct visitors over any span of days, from stored daily summaries.

A summary holds a day's session rows and a sketch of its visitors for one channel. Sketches
merge, so a span of days is answered without its sessions, and a new day is added without
the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subfunnel.config import ReportConfig

#: Base-2 logarithm of a sketch's largest number of buckets; the error is about 0.8%.
PRECISION = 14
SPANS = (7, 28, 90)


def add_sessions(attributed: DataFrame, store: str, load: str) -> None:
    """Summarizes attributed sessions into the folder ``store`` under the name ``load``.

    Loads may come in any order and share days, as when sessions arrive late. Repeating a
    load with the same sessions, such as after a failure, changes nothing.
    """
    daily = attributed.where(F.col("session_date").isNotNull()).groupBy("session_date", "channel").agg(
        F.count("*").alias("sessions"), F.hll_sketch_agg("fullvisitorid", PRECISION).alias("visitors"))
    daily.withColumn("load", F.lit(load)).write.mode("append").parquet(store)


def daily_summaries(spark: SparkSession, store: str) -> DataFrame:
    """(session_date, channel, sessions, visitors), one row per day and channel and load."""
    once = spark.read.parquet(store).groupBy("load", "session_date", "channel")
    return once.agg(F.max("sessions").alias("sessions"), F.hll_union_agg("visitors").alias("visitors")).drop("load")


def rolling_visitors(
    spark: SparkSession, store: str, cfg: ReportConfig = ReportConfig(), spans: tuple[int, ...] = SPANS,
) -> DataFrame:
    """Session rows and estimated distinct visitors per channel in the ``span_days`` days up
    to each ``end_date`` of the report's window. Spans without sessions have no row.

    Days are cut into blocks as long as the span. Every span is then the end of one block
    and the beginning of the next, so each day is merged twice for a span of any length.
    """
    daily = daily_summaries(spark, store)
    reach = max(spans) - 1
    # A day without sessions still ends spans, and begins them.
    around = F.sequence(F.date_sub(F.min("session_date"), reach), F.date_add(F.max("session_date"), reach))
    nobody = F.hll_sketch_agg(F.lit(None).cast("string"), PRECISION)
    empty = daily.groupBy("channel").agg(around.alias("days"), nobody.alias("visitors")).select(
        F.explode("days").alias("session_date"), "channel", F.lit(0).cast("long").alias("sessions"), "visitors")
    days = daily.unionByName(empty).groupBy("session_date", "channel").agg(
        F.sum("sessions").alias("sessions"), F.hll_union_agg("visitors").alias("visitors"))

    number = F.unix_date("session_date")
    placed = days.withColumn("span_days", F.explode(F.array(*map(F.lit, spans)))).withColumns({
        "block": F.floor(number / F.col("span_days")), "place": F.pmod(number, F.col("span_days"))})
    block = Window.partitionBy("channel", "span_days", "block").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def merged(order, end_date):
        return [end_date.alias("end_date"), "span_days", "channel", "place",
                F.sum("sessions").over(block.orderBy(order)).alias("sessions"),
                F.hll_union_agg("visitors").over(block.orderBy(order)).alias("visitors")]

    beginnings = placed.select(*merged(F.asc("place"), F.col("session_date")))
    ends = placed.select(*merged(F.desc("place"), F.date_add("session_date", F.col("span_days") - 1))).where("place > 0")
    in_window = (F.col("end_date") >= F.lit(cfg.current_start)) & (F.col("end_date") < F.lit(cfg.as_of))
    parts = beginnings.unionByName(ends).where(in_window).groupBy("end_date", "span_days", "channel")
    return parts.agg(
        F.sum("sessions").alias("sessions"), F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors_approx"),
    ).where("sessions > 0")

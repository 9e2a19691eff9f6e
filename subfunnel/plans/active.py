"""Subscriptions active at the end of each day.

A contract may have several records that run at once, of which the latest started one
counts. Each record is therefore reduced to the spans of days on which it counts; the daily
figures are running sums over the starts and ends of these spans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subfunnel.config import ReportConfig
from subfunnel.operators.enrich import CONTRACT, START, SUB_KEY
from subfunnel.sources.tables import Inputs

DIMS = ["channel", "geonetwork_country", "initial_plan"]
_OPEN = dt.date(9999, 12, 31)


def counted_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For records (contract, start, end, record) sorted by contract and precedence, the
    spans (start, end, record) on which each is the last of its contract to run; ``end``
    is the first day on which it no longer runs.

    Keeps, for the contract being read, the records that may count again once the later
    ones have ended. Each of them outlives those above it.
    """
    contract, since, running, spans = None, None, [], []

    def advance(to: dt.date) -> None:
        nonlocal since
        while running and since < to:
            end, record = running[-1]
            until = min(end, to)
            if since < until:
                spans.append((since, until, record))
                since = until
            if end <= to:
                running.pop()

    for batch in batches:
        for owner, start, end, record in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if owner != contract:
                advance(_OPEN)
                contract, since, running = owner, start, []
            advance(start)
            since = start
            while running and running[-1][0] <= end:
                running.pop()
            running.append((end, record))
        yield _as_batch(spans)
        spans.clear()
    advance(_OPEN)
    yield _as_batch(spans)


def _as_batch(spans: list[tuple]) -> pa.RecordBatch:
    columns = zip(*spans, strict=True) if spans else ([], [], [])
    types = (pa.date32(), pa.date32(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["start", "end", "record"])


def active_subscriptions_daily(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Active and paying subscriptions per day, channel, country and plan, for every day
    from 1 January three years back up to yesterday.

    A subscription is a contract, or a record without one. It counts under the latest
    started record that runs on the day (ties: the larger key), and not at all while that
    record lacks a known channel or country.
    """
    records = inputs.subscription_dim.select(
        SUB_KEY, CONTRACT, START, F.to_date(START).alias("start"),
        F.coalesce(F.to_date("termination_date"), F.lit(_OPEN)).alias("end"),
    ).where((F.col("start") < F.col("end")) & (F.col("start") < F.lit(cfg.as_of)) & (F.col("end") > F.lit(cfg.current_start)))
    # Of a contract's records with equal days only the last can count. That bounds what one
    # contract brings into a task by the number of days, however many records it has.
    shared = records.where(F.col(CONTRACT).isNotNull()).groupBy(CONTRACT, "start", "end").agg(
        F.max(F.struct(START, SUB_KEY)).alias("last"))
    in_order = shared.repartition(CONTRACT).sortWithinPartitions(CONTRACT, "last").select(
        CONTRACT, "start", "end", f"last.{SUB_KEY}")
    alone = records.where(F.col(CONTRACT).isNull()).select("start", "end", F.col(SUB_KEY).alias("record"))
    spans = in_order.mapInArrow(counted_spans, "start date, end date, record long").union(alone)
    return _daily(_with_dimensions(spans, inputs), cfg)


def _with_dimensions(spans: DataFrame, inputs: Inputs) -> DataFrame:
    channels = inputs.channel_dim.select("dim_channel_key", "channel")
    countries = inputs.geo_network.select("dim_geo_network_key", F.col("country").alias("geonetwork_country"))
    records = inputs.subscription_dim.select(
        F.col(SUB_KEY).alias("record"), "initial_plan", "dim_channel_key", "dim_geo_network_key",
        F.to_date("first_successful_non_trivial_payment_date_aet").alias("paid"))
    return spans.join(records, "record").join(channels, "dim_channel_key").join(countries, "dim_geo_network_key")


def _daily(spans: DataFrame, cfg: ReportConfig) -> DataFrame:
    start = F.greatest("start", F.lit(cfg.current_start))

    def change(day: Column, subs: int, paying: Column | int) -> Column:
        return F.struct(day.alias("day"), F.lit(subs).alias("subs"), F.lit(paying).alias("paying"))

    paid_from = F.greatest(start, "paid")
    pays = F.col("paid").isNotNull() & (paid_from < F.col("end"))
    changes = F.array(
        change(start, 1, 0), change(F.when(pays, paid_from), 0, 1), change(F.col("end"), -1, F.when(pays, -1).otherwise(0)))
    by_day = spans.select(*DIMS, F.inline(changes)).where((F.col("day") < F.lit(cfg.as_of))).groupBy(*DIMS, "day").agg(
        F.sum("subs").alias("subs"), F.sum("paying").alias("paying"))
    in_time = Window.partitionBy(*DIMS).orderBy("day")
    levels = by_day.select(
        *DIMS, "day", F.sum("subs").over(in_time).alias("active_subs"), F.sum("paying").over(in_time).alias("paying_subs"),
        F.lead("day", 1, cfg.as_of).over(in_time).alias("next"),
    ).where("active_subs > 0")
    days = F.explode(F.sequence("day", F.date_sub("next", 1))).alias("calendar_date")
    return levels.select(days, *DIMS, "active_subs", "paying_subs")

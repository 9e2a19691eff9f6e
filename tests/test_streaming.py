"""Streaming jobs: files arrive in several drops, out of time order, and the job is
stopped and restarted between drops; the final answer must equal the batch query."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import bag, spark_rows
from subfunnel import jobs
from subfunnel import schema as sc
from subfunnel.config import ReportConfig
from subfunnel.operators import enrich, traffic as T
from subfunnel.sources.tables import load_inputs, read_table
from subfunnel.streaming import streams

CFG = ReportConfig()


def _drops(spark, base: str, table: str, order_col: str, parts: int = 4):
    """A new landing folder and a function that writes the ``i``-th of ``parts`` files
    of ``table`` into it. Later files hold earlier rows, so the stream sees data out of
    time order."""
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    rows = read_table(spark, base, table)
    order = Window.orderBy(F.desc_nulls_last(order_col), *[F.col(c) for c in rows.columns])
    df = rows.withColumn("_part", F.ntile(parts).over(order))

    def drop(i: int) -> None:
        rows = df.where(F.col("_part") == i + 1).drop("_part")
        rows.coalesce(1).write.parquet(os.path.join(landing, f"drop-{i}"))
        for f in os.listdir(os.path.join(landing, f"drop-{i}")):
            if f.endswith(".parquet"):
                os.link(os.path.join(landing, f"drop-{i}", f), os.path.join(landing, f"{table}-{i}.parquet"))

    return landing, drop


def _state():
    return tempfile.mkdtemp(prefix="state-", dir="/tmp")


def test_ingest_is_exactly_once_across_restarts(spark, sf0001):
    landing, drop = _drops(spark, sf0001, sc.WEB_SESSIONS, "date_aest")
    state = _state()
    drop(0)
    drop(1)
    first = streams.ingest_web_sessions(spark, landing, state_dir=state, glob="web_sessions-*.parquet", max_files=1)
    assert first.count() > 0
    streams.ingest_web_sessions(spark, landing, state_dir=state, glob="web_sessions-*.parquet")
    drop(2)
    drop(3)
    final = streams.ingest_web_sessions(spark, landing, state_dir=state, glob="web_sessions-*.parquet", max_files=1)
    assert bag(spark_rows(final)) == bag(spark_rows(read_table(spark, sf0001, sc.WEB_SESSIONS)))


def test_streaming_traffic_equals_batch(spark, sf0001):
    inputs = load_inputs(spark, sf0001)
    landing, drop = _drops(spark, sf0001, sc.WEB_SESSIONS, "date_aest")
    state = _state()
    for i in range(4):
        drop(i)
        got = streams.streaming_daily_traffic(
            spark, landing, inputs.session_channel, CFG, state_dir=state, glob="web_sessions-*.parquet", max_files=1
        )
    assert bag(spark_rows(got)) == bag(spark_rows(T.daily_traffic(inputs, CFG)))


def test_streaming_signups_equals_batch(spark, sf0001):
    inputs = load_inputs(spark, sf0001)
    landing, drop = _drops(spark, sf0001, sc.USER_SIGNUPS, "signup_date")
    state = _state()
    drop(0)
    drop(1)
    streams.streaming_daily_signups(spark, landing, inputs, CFG, state_dir=state, glob="user_signups-*.parquet")
    drop(2)
    drop(3)
    got = streams.streaming_daily_signups(spark, landing, inputs, CFG, state_dir=state, glob="user_signups-*.parquet")
    assert bag(spark_rows(got)) == bag(spark_rows(T.daily_signups(inputs, CFG)))


def test_streaming_first_coupon_replaces_answers(spark, sf0001):
    inputs = load_inputs(spark, sf0001)
    landing, drop = _drops(spark, sf0001, sc.SUBSCRIPTION_TRANSACTIONS, "dim_date_key")
    state = _state()
    drop(0)
    early = streams.streaming_first_coupon(
        spark, landing, inputs, CFG, state_dir=state, glob="subscription_transactions-*.parquet"
    ).count()
    for i in (1, 2, 3):
        drop(i)
    got = streams.streaming_first_coupon(
        spark, landing, inputs, CFG, state_dir=state, glob="subscription_transactions-*.parquet", max_files=1
    )
    assert early > 0
    assert bag(spark_rows(got)) == bag(spark_rows(enrich.first_coupon(inputs, CFG)))


def test_late_files_with_old_time_stamps_are_read(spark, sf0001):
    landing, drop = _drops(spark, sf0001, sc.WEB_SESSIONS, "date_aest", parts=2)
    state = _state()
    drop(0)
    first = streams.ingest_web_sessions(spark, landing, state_dir=state, glob="web_sessions-*.parquet").count()
    drop(1)
    os.utime(os.path.join(landing, "web_sessions-1.parquet"), (1e9, 1e9))
    both = streams.ingest_web_sessions(spark, landing, state_dir=state, glob="web_sessions-*.parquet").count()
    assert first < both == read_table(spark, sf0001, sc.WEB_SESSIONS).count()


def test_jobs_read_tables_stored_as_folders(spark, sf0001):
    base = tempfile.mkdtemp(prefix="folders-", dir="/tmp")
    for table, frame in load_inputs(spark, sf0001).as_dict().items():
        frame.repartition(3).write.parquet(os.path.join(base, f"{table}.parquet"))
    assert jobs.ingest_web_sessions(spark, base).count() == read_table(spark, sf0001, sc.WEB_SESSIONS).count()
    assert bag(spark_rows(jobs.streaming_daily_traffic(spark, base))) == bag(spark_rows(jobs.daily_traffic(spark, base)))


def test_jobs_read_tables_stored_as_single_files(spark, sf0001):
    rows = bag(spark_rows(jobs.ingest_web_sessions(spark, sf0001)))
    assert rows == bag(spark_rows(read_table(spark, sf0001, sc.WEB_SESSIONS)))
    for streamed, batch in [
        (jobs.streaming_daily_traffic, jobs.daily_traffic), (jobs.streaming_daily_signups, jobs.daily_signups),
        (jobs.streaming_first_coupon, jobs.first_coupon),
    ]:
        assert bag(spark_rows(streamed(spark, sf0001))) == bag(spark_rows(batch(spark, sf0001)))


def test_current_subscriptions_equal_the_last_exports(spark, sf0001):
    landing, drop = _drops(spark, sf0001, sc.SUBSCRIPTION_CHANGES, "exported_at", parts=3)
    state = _state()
    for i in range(3):
        drop(i)
        got = streams.streaming_current_subscriptions(
            spark, landing, state_dir=state, glob="subscription_changes-*.parquet", max_files=1)
    assert bag(spark_rows(got)) == bag(spark_rows(jobs.streaming_current_subscriptions(spark, sf0001)))
    number, path = streams.last_snapshot(spark, state)
    assert number == 3 and spark.read.parquet(path).count() == got.count()


def test_a_stop_before_a_snapshot_is_named_loses_nothing(spark, sf0001, monkeypatch):
    landing, drop = _drops(spark, sf0001, sc.SUBSCRIPTION_CHANGES, "exported_at", parts=3)
    state = _state()
    run = lambda: streams.streaming_current_subscriptions(
        spark, landing, state_dir=state, glob="subscription_changes-*.parquet")
    drop(0)
    before = bag(spark_rows(run()))
    first = streams.last_snapshot(spark, state)
    drop(1)
    for step in ["name_snapshot", "write_snapshot"]:  # the stream has committed its batch by then
        with monkeypatch.context() as patched:
            patched.setattr(streams, step, lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
            with pytest.raises(KeyboardInterrupt):
                run()
        assert streams.last_snapshot(spark, state) == first
        assert bag(spark_rows(spark.read.parquet(first[1]).drop("_batch"))) == before
        drop(2) if step == "name_snapshot" else None
    assert bag(spark_rows(run())) == bag(spark_rows(jobs.streaming_current_subscriptions(spark, sf0001)))

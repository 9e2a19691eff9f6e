"""Subscription records as they were known in the past, and the report over them."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from builders import SUB_DEFAULTS, ts
from compare import bag, spark_rows
from subfunnel import jobs, schema as sc
from subfunnel.config import ReportConfig
from subfunnel.plans import history, report, summaries
from subfunnel.sources.tables import load_inputs, read_table

STATE = sc.RECORD_STATE


def _changes(spark, *rows: dict):
    """Made-up exports; each row names only what differs from the default record."""
    schema = sc.TABLE_SCHEMAS[sc.SUBSCRIPTION_CHANGES]
    filled = [{**SUB_DEFAULTS, "change_key": i, "dim_subscription_key": 1, **r} for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in filled], schema)


def _brute_force_versions(rows) -> set:
    exports = {}
    for r in sorted(rows, key=lambda r: r.change_key):
        exports[r.dim_subscription_key, r.exported_at] = tuple(r[c] for c in STATE)
    versions = []
    for (key, at), state in sorted(exports.items()):
        if versions and versions[-1][0] == key:
            if versions[-1][3] == state:
                continue
            versions[-1][2] = at
        versions.append([key, at, None, state])
    return {(k, a, b, *state) for k, a, b, state in versions}


def test_history_equals_brute_force_and_has_no_gaps(spark, sf001):
    changes = read_table(spark, sf001, sc.SUBSCRIPTION_CHANGES)
    got = [tuple(r) for r in history.subscription_record_history(changes).collect()]
    assert len(set(got)) == len(got)
    assert set(got) == _brute_force_versions(changes.collect())
    ends = {}
    for key, start, end, *_ in sorted(got, key=lambda r: (r[0], r[1])):
        assert ends.get(key, start) == start
        ends[key] = end
    assert set(ends.values()) == {None}


def test_returning_states_repeats_and_ties(spark):
    day = [ts(f"2022-01-0{i} 23:50") for i in range(1, 6)]
    changes = _changes(
        spark,
        dict(exported_at=day[3], initial_plan="team_annual"),  # out of time order
        dict(exported_at=day[0], initial_plan="team_annual"),
        dict(exported_at=day[1], initial_plan="team_annual"),  # exported again, unchanged
        dict(exported_at=day[2], initial_plan="team_annual"),
        dict(exported_at=day[2], initial_plan=None),  # the larger key of one export counts
    )
    got = history.subscription_record_history(changes).select("initial_plan", "valid_from", "valid_to").collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == [
        ("team_annual", day[0], day[2]), (None, day[2], day[3]), ("team_annual", day[3], None)]
    known = {d: [r.initial_plan for r in history.records_known_on(changes, d).collect()]
             for d in (dt.date(2021, 12, 31), dt.date(2022, 1, 2), dt.date(2022, 1, 3))}
    assert list(known.values()) == [[], ["team_annual"], [None]]


def test_a_payment_exported_between_two_runs_changes_a_past_day(spark, sf0001):
    """The made-up record starts in March; its payment is only exported on 10 June."""
    base = tempfile.mkdtemp(prefix="states-", dir="/tmp")
    for table, frame in load_inputs(spark, sf0001).as_dict().items():
        frame.write.parquet(os.path.join(base, f"{table}.parquet"))
    paid = dict(first_successful_payment_date_aet=ts("2022-03-02"),
                first_successful_non_trivial_payment_date_aet=ts("2022-03-02"))
    record = dict(subscription_start_date=ts("2022-03-01"), dim_subscription_key=10**9, dim_geo_network_key=1000)
    _changes(
        spark, dict(exported_at=ts("2022-03-01 23:55"), **record), dict(exported_at=ts("2022-06-10 23:55"), **record, **paid),
    ).write.parquet(os.path.join(base, f"{sc.SUBSCRIPTION_CHANGES}.parquet"))
    rows = jobs.report_restatement_diff(spark, base).where(F.col("period") == "Current Year").collect()
    moved = {(r.calendar_date, r.has_paying_subscription): (
        r.total_subs_t1, r.total_subs_t2, r.total_subs_payment_t1, r.total_subs_payment_t2) for r in rows}
    start, payment = dt.date(2022, 3, 1), dt.date(2022, 3, 2)
    assert sorted(v for (day, _), v in moved.items() if day == start) == [(0, 1, 0, 0), (1, 0, 0, 0)]
    assert [v for (day, _), v in moved.items() if day == payment] == [(0, 0, 0, 1)]


def test_restatement_compares_the_states_of_both_days(spark, sf001):
    cfg, earlier = ReportConfig(), dt.date(2022, 6, 8)
    changes = read_table(spark, sf001, sc.SUBSCRIPTION_CHANGES).collect()
    inputs = load_inputs(spark, sf001)

    def run(day: dt.date):
        last = {}
        for r in changes:
            if r.exported_at.date() <= day:
                key = (r.exported_at, r.change_key)
                if r.dim_subscription_key not in last or key > last[r.dim_subscription_key][0]:
                    last[r.dim_subscription_key] = key, (r.dim_subscription_key, *[r[c] for c in STATE])
        known = spark.createDataFrame([state for _, state in last.values()], sc.INPUT_SCHEMAS[sc.SUBSCRIPTION_DIM])
        return report.funnel_report_merged(dataclasses.replace(inputs, subscription_dim=known), cfg.replace(as_of=day))

    want = bag(spark_rows(summaries.report_restatement_diff(run(earlier), run(cfg.as_of), earlier)))
    assert bag(spark_rows(jobs.report_restatement_diff(spark, sf001))) == want
    assert want

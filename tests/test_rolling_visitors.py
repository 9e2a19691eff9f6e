"""Spans of days answered from stored summaries equal counts over the sessions."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from subfunnel import jobs
from subfunnel.config import ReportConfig
from subfunnel.plans import visitors

CFG = ReportConfig(as_of=dt.date(2021, 4, 1))
ROWS = "session_date date, channel string, fullvisitorid string"


def _brute_force(rows, spans, cfg=CFG):
    found = {}
    for day, channel, visitor in rows:
        for span in spans:
            for later in range(span):
                end = day + dt.timedelta(days=later) if day else None
                if end and cfg.current_start <= end < cfg.as_of:
                    found.setdefault((end, span, channel), []).append(visitor)
    return {key: (len(v), len({x for x in v if x is not None})) for key, v in found.items()}


def _same(got, want):
    got = {(r.end_date, r.span_days, r.channel): (r.sessions, r.visitors_approx) for r in got.collect()}
    assert got.keys() == want.keys()
    for key, (sessions, exact) in want.items():
        assert got[key][0] == sessions and abs(got[key][1] - exact) <= max(2, 0.05 * exact), key


def test_spans_equal_brute_force_when_days_arrive_late_and_twice(spark):
    # Made-up sessions with gaps, a day before the window, missing channels, visitors and dates.
    rng = random.Random(5)
    first = dt.date(2017, 12, 28)
    days = [first, *[dt.date(2021, 1, 1) + dt.timedelta(days=rng.choice([0, 1, 2, 9, 40, 41, 80, 89])) for _ in range(400)], None]
    rows = [(day, rng.choice(["Direct", "Email", None]), rng.choice([None, *map(str, range(60))])) for day in days]
    store = tempfile.mkdtemp(prefix="summaries-", dir="/tmp")
    for name in ["second", "first", "second"]:  # loads in any order, one of them repeated
        part = rows[:150] if name == "first" else rows[150:]
        visitors.add_sessions(spark.createDataFrame(part, ROWS), store, name)
    for spans in [(7, 28, 90), (1, 13)]:
        _same(visitors.rolling_visitors(spark, store, CFG, spans), _brute_force(rows, spans))


def test_the_query_equals_counts_over_attributed_sessions(spark, sf0001):
    rows = [(r.session_date, r.channel, r.fullvisitorid) for r in jobs.attributed_sessions(spark, sf0001).collect()]
    _same(jobs.rolling_visitors(spark, sf0001), _brute_force(rows, visitors.SPANS, ReportConfig()))

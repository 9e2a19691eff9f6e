"""The monthly channel funnel on hand-built report rows: NULL measures read as 0, a
step after an empty step has no ratio, and last year's rows are left out."""

from __future__ import annotations

import datetime as dt

from subfunnel import schema as sc
from subfunnel.plans import summaries


def _row(period, day, channel, **measures):
    values = {c: None for c in sc.MERGED_COLUMNS}
    values.update(last_date=dt.date(2022, 6, 14), period=period, calendar_date=day, channel=channel, **measures)
    return tuple(values[c] for c in sc.MERGED_COLUMNS)


def test_ratios_and_empty_steps(spark):
    rows = [
        _row("Current Year", dt.date(2022, 1, 3), "Email", sessions=6, signups=2, total_subs=0),
        _row("Current Year", dt.date(2022, 1, 20), "Email", sessions=4, total_subs_payment=None),
        _row("Current Year", dt.date(2022, 2, 1), None, sessions=0, signups=1, total_subs=2, total_subs_payment=1),
        _row("Last Year", dt.date(2022, 1, 3), "Email", sessions_ly=100, signups_ly=50),
    ]
    report = spark.createDataFrame(rows, sc.report_schema(sc.MERGED_COLUMNS))
    got = {(r.month, r.channel): tuple(r)[2:] for r in summaries.channel_funnel_conversion(report).collect()}
    assert got == {
        (dt.date(2022, 1, 1), "Email"): (10, 2, 0, 0, 0.2, 0.0, None),
        (dt.date(2022, 2, 1), None): (0, 1, 2, 1, None, 2.0, 0.5),
    }

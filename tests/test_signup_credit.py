"""Signups credited to the sessions before them."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from builders import frames, ts
from subfunnel import schema as sc
from subfunnel.config import ReportConfig
from subfunnel.plans import attribution


def _session(sid: str, visitor: str | None, at: str) -> dict:
    return dict(sessionid=sid, fullvisitorid=visitor, visitid=1, date_aest=ts(at), date=int(at[:10].replace("-", "")))


def _credits(inputs) -> dict:
    rows = attribution.signup_touch_attribution(inputs).collect()
    return {(str(r.signup_month)[:7], r.channel): tuple(round(v, 6) for v in r[2:]) for r in rows}


def test_credit_of_first_last_and_all_touches(spark):
    inputs = frames(spark, **{
        sc.WEB_SESSIONS: [
            _session("a", "v", "2022-02-08 10:00"),  # exactly the look-back time before the signup
            _session("b", "v", "2022-02-20 10:00"), _session("b", "v", "2022-02-20 10:00"),
            _session("c", "v", "2022-03-10 10:00"), _session("old", "v", "2022-02-08 09:59"),
            _session("new", "v", "2022-03-10 10:01"), _session("other", "w", "2022-03-01 10:00"),
        ],
        sc.SESSION_CHANNEL: [
            dict(sessionid="a", channel="Email"), dict(sessionid="b", channel="Ads"), dict(sessionid="b", channel="Ads"),
            dict(sessionid="c", channel="Ads"), dict(sessionid="c", channel="Social"), dict(sessionid="old", channel="Old"),
        ],
        sc.USER_SIGNUPS: [
            dict(dim_user_key=1, sessionid="c", signup_date=ts("2022-03-10 10:00")),
            dict(dim_user_key=1, sessionid="other", signup_date=ts("2022-03-12 10:00")),  # not the first
            dict(dim_user_key=2, sessionid=None, signup_date=ts("2022-03-10 10:00")),
        ],
    })
    assert _credits(inputs) == {
        ("2022-03", "Email"): (1, 0, 0.25), ("2022-03", "Ads"): (0, 0.5, 0.5),
        ("2022-03", "Social"): (0, 0.5, 0.25), ("2022-03", None): (1, 1, 1),
    }


def test_a_session_shared_by_visitors_counts_once_for_a_user_who_was_both(spark):
    inputs = frames(spark, **{
        sc.WEB_SESSIONS: [
            _session("s", "v", "2022-03-10 10:00"), _session("s", "w", "2022-03-10 10:00"), _session("t", "w", "2022-03-09 10:00")],
        sc.SESSION_CHANNEL: [dict(sessionid="s", channel="Ads"), dict(sessionid="t", channel="Email")],
        sc.USER_SIGNUPS: [dict(dim_user_key=1, sessionid="s", signup_date=ts("2022-03-10 11:00"))],
    })
    assert _credits(inputs) == {("2022-03", "Ads"): (0, 1, 0.5), ("2022-03", "Email"): (1, 0, 0.5)}


def test_a_visitor_with_many_signups(spark):
    """A made-up crawler whose every session signs somebody up."""
    n = 300
    at = [f"2022-03-{1 + i * 28 // n:02} {i % 24:02}:{i % 60:02}" for i in range(n)]
    inputs = frames(spark, **{
        sc.WEB_SESSIONS: [_session(f"s{i}", "crawler", at[i]) for i in range(n)],
        sc.SESSION_CHANNEL: [dict(sessionid=f"s{i}", channel=f"c{i % 3}") for i in range(n)],
        sc.USER_SIGNUPS: [dict(dim_user_key=i, sessionid=f"s{i}", signup_date=ts(at[i])) for i in range(n)],
    })
    want = defaultdict(float)
    for i in range(n):
        touches = [j for j in range(n) if at[j] <= at[i]]
        for j in touches:
            want[f"c{j % 3}"] += 1 / len(touches)
    got = {r.channel: r.all_touches for r in attribution.signup_touch_attribution(inputs).collect()}
    assert got == pytest.approx(dict(want))


def test_only_sessions_near_a_visitors_signup_are_counted(spark):
    inputs = frames(spark, **{
        sc.WEB_SESSIONS: [
            _session("signup", "v", "2022-03-10 10:00"), _session("month", "v", "2022-02-08 10:00"), _session("year", "v", "2021-03-10 10:00"),
            _session("other", "w", "2022-03-10 10:00"), *[_session(f"d{i}", "v", f"2022-02-{i} 10:00") for i in range(10, 29)]],
        sc.SESSION_CHANNEL: [dict(sessionid="month", channel="Email"), dict(sessionid="signup", channel=None), dict(sessionid="signup", channel="Ads")],
        sc.USER_SIGNUPS: [dict(dim_user_key=1, sessionid="signup", signup_date=ts("2022-03-10 10:00"))],
    })
    cfg, lookback = ReportConfig(), dt.timedelta(days=30)
    people = attribution._people(attribution.first_signups(inputs, cfg), inputs.web_sessions, lookback)
    found = attribution.touches(inputs, people, cfg.current_start, cfg.as_of, lookback).collect()
    assert {tuple(r.owner) for r in found} == {("v",)}
    assert sum(r.n for r in found) == 22 and min(r["at"] for r in found) == ts("2022-02-08 10:00")
    assert _credits(inputs) == {
        ("2022-03", "Email"): (1, 0, round(1 / 22, 6)), ("2022-03", "Ads"): (0, 0.5, round(1 / 22, 6)),
        ("2022-03", None): (0, 0.5, round(20 / 22, 6))}

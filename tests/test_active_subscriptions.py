"""Active subscriptions per day against a count made day by day."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from builders import frames
from subfunnel import schema as sc
from subfunnel.config import ReportConfig
from subfunnel.plans import active

CFG = ReportConfig(as_of=dt.date(2021, 3, 20), history_years=1)


def _by_day(inputs, cfg: ReportConfig) -> dict:
    records = inputs.subscription_dim.collect()
    channels = {r.dim_channel_key: r.channel for r in inputs.channel_dim.collect()}
    countries = {r.dim_geo_network_key: r.country for r in inputs.geo_network.collect()}
    active_subs, paying = Counter(), Counter()
    for n in range((cfg.as_of - cfg.current_start).days):
        day, last = cfg.current_start + dt.timedelta(days=n), {}
        for r in records:
            ended = r.termination_date is not None and r.termination_date.date() <= day
            if r.subscription_start_date.date() <= day and not ended:
                owner = r.recurly_subscription_id or r.dim_subscription_key
                order = (r.subscription_start_date, r.dim_subscription_key)
                last[owner] = max(last.get(owner, (order, r)), (order, r), key=lambda x: x[0])
        for _, r in last.values():
            if r.dim_channel_key in channels and r.dim_geo_network_key in countries:
                key = (day, channels[r.dim_channel_key], countries[r.dim_geo_network_key], r.initial_plan)
                paid = r.first_successful_non_trivial_payment_date_aet
                active_subs[key] += 1
                paying[key] += paid is not None and paid.date() <= day
    return {key: (n, paying[key]) for key, n in active_subs.items()}


def test_overlapping_records_count_once_a_day(spark):
    """Made-up contracts whose records nest, touch, tie, end before they start and return;
    one contract holds a third of all records."""
    draw = random.Random(7)
    first = dt.datetime(2019, 12, 1, 9)
    rows = []
    for key in range(240):
        start = first + dt.timedelta(days=draw.randrange(480), hours=draw.choice([0, 0, 5]))
        end, paid = (start + dt.timedelta(days=draw.randrange(-2, 150)) if draw.random() < 0.8 else None for _ in "ab")
        rows.append(dict(
            dim_subscription_key=key, subscription_start_date=start, termination_date=end,
            recurly_subscription_id=draw.choice(["big", None, f"c{draw.randrange(25)}"]),
            first_successful_non_trivial_payment_date_aet=paid, initial_plan=draw.choice(["team_annual", None]),
            dim_channel_key=draw.choice([1, 1, 1, 9]), dim_geo_network_key=draw.choice([1, 1, 1, None])))
    inputs = frames(spark, **{sc.SUBSCRIPTION_DIM: rows})
    got = {tuple(r[:4]): tuple(r[4:]) for r in active.active_subscriptions_daily(inputs, CFG).collect()}
    assert got == _by_day(inputs, CFG)
    assert len(got) > 400


def test_no_records(spark):
    assert active.active_subscriptions_daily(frames(spark), CFG).collect() == []

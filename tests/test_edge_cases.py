"""Hand-derived answers for the report's quirks, on tiny inputs built per test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import frames, subs, ts
from subfunnel.config import ReportConfig
from subfunnel.operators import enrich, subscriptions as S, traffic as T
from subfunnel.plans import report

CFG = ReportConfig()  # as_of 2022-06-15
D = dt.date


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_classify_coupons(spark):
    inp = frames(spark, coupon_dim=[
        dict(dim_coupon_key=1, discount_percent=100, name="x"),
        dict(dim_coupon_key=2, discount_percent=20, name="FREEbie"),
        dict(dim_coupon_key=3, discount_percent=20, name="x"),
        dict(dim_coupon_key=4, discount_percent=None, name=None),
        dict(dim_coupon_key=0, discount_percent=None, name="No Coupon"),
        dict(dim_coupon_key=5, discount_percent=99.99, name="  Freelancer Promo"),
    ])
    got = dict(rows(enrich.classify_coupons(inp.coupon_dim), "dim_coupon_key", "coupon_type"))
    assert got == {1: "full free", 2: "full free", 3: "partial free", 4: "partial free",
                   0: "no coupon", 5: "full free"}


def _tx(key, sub, coupon, day):
    return dict(transaction_key=key, dim_subscription_key=sub, dim_coupon_key=coupon, dim_date_key=day,
                transaction_type="charge", amount_usd=10)


def test_first_coupon_skips_uncouponed_and_breaks_ties(spark):
    inp = frames(
        spark,
        coupon_dim=[dict(dim_coupon_key=k, discount_percent=20, name="x") for k in (5, 9)],
        subscription_transactions=[
            _tx(1, 1, 0, 20210101), _tx(2, 1, 9, 20210201),   # first invoice without coupon
            _tx(3, 2, 9, 20210301), _tx(4, 2, 5, 20210301),   # same day: smaller key wins
            _tx(5, 3, 77, 20200101), _tx(6, 3, None, 20200101), _tx(7, 3, 5, None),  # unknown, NULL key, NULL day
        ],
    )
    got = rows(enrich.first_coupon(inp), "dim_subscription_key", "dim_coupon_key", "coupon_type")
    assert got == [(1, 9, "partial free"), (2, 5, "partial free"), (3, 5, "partial free")]


def test_acquisition_offer_trial_rules(spark):
    inp = frames(spark, subscription_dim=subs(
        dict(subscription_started_on_trial=True, subscription_start_date=ts("2021-02-07 23:59")),
        dict(subscription_started_on_trial=True, subscription_start_date=ts("2021-02-08 00:00")),
        dict(subscription_started_on_trial=True, subscription_start_date=ts("2021-02-08"),
             subscription_platform="braintree"),
        dict(subscription_started_on_trial=True, subscription_platform="Recurly"),
        dict(subscription_started_on_trial=None),
    ))
    got = rows(enrich.acquisition_offer(inp), "dim_subscription_key", "coupon_type_first_invoice")
    assert [t for _, t in got] == ["no coupon", "free trial", "no coupon", "no coupon", "no coupon"]


def test_paying_status(spark):
    inp = frames(spark, subscription_dim=subs(
        dict(first_successful_payment_date_aet=ts("2021-03-02"),
             first_successful_non_trivial_payment_date_aet=ts("2021-03-05")),
        dict(first_successful_payment_date_aet=ts("2021-03-02")),
        dict(),
        dict(first_successful_non_trivial_payment_date_aet=ts("2021-03-05")),
    ))
    got = [s for _, s in rows(enrich.paying_status(inp.subscription_dim), "dim_subscription_key",
                              "has_paying_subscription")]
    assert got == ["paying sub >$1", "paying sub $1 coupon or less", "on free trial/free coupon",
                   "paying sub >$1"]


def test_annual_pattern_wildcard(spark):
    inp = frames(spark, subscription_dim=subs(
        *[dict(initial_plan=p) for p in ("team_annual", "semiannual", "annual", "x_ANNUAL")]
    ))
    out = S.daily_starts(inp, CFG)
    got = dict(rows(out, "initial_plan", "total_subs_annual"))
    assert got == {"team_annual": 1, "semiannual": 1, "annual": None, "x_ANNUAL": None}


def _merged_row(out, day, period="Current Year"):
    picked = out.where((F.col("calendar_date") == F.lit(day)) & (F.col("period") == period)).collect()
    assert len(picked) == 1, picked
    return picked[0].asDict()


def test_null_counts_and_padding(spark):
    # A lone first subscription: return_subs is NULL; a payment on the start day adds
    # a row of another family on the same key, which turns it into 0.
    lone = frames(spark, subscription_dim=subs(dict()))
    r = _merged_row(report.funnel_report_merged(lone, CFG), D(2021, 3, 1))
    assert (r["first_subs"], r["return_subs"], r["total_subs"]) == (1, None, 1)
    paid = frames(spark, subscription_dim=subs(dict(
        first_successful_payment_date_aet=ts("2021-03-01"),
        first_successful_non_trivial_payment_date_aet=ts("2021-03-01"),
    )))
    r = _merged_row(report.funnel_report_merged(paid, CFG), D(2021, 3, 1))
    assert (r["first_subs"], r["return_subs"], r["total_subs_payment"]) == (1, 0, 1)


def test_null_flags(spark):
    inp = frames(spark, subscription_dim=subs(
        dict(is_first_subscription=None), dict(plan_change=None, subscription_start_date=ts("2021-03-02")),
    ))
    got = rows(S.daily_starts(inp, CFG), "calendar_date", "first_subs", "return_subs", "total_subs")
    assert got == [(D(2021, 3, 1), None, None, 1)]


def _terminated(platform, contract=None, key=None, start="2021-01-01", end="2021-05-01"):
    row = dict(subscription_platform=platform, recurly_subscription_id=contract,
               subscription_start_date=ts(start), termination_date=ts(end))
    if key is not None:
        row["dim_subscription_key"] = key
    return row


def test_equal_termination_groups_report_once(spark):
    later = dict(subscription_start_date=ts("2022-06-01"))  # sets the latest start date
    base = subs(_terminated("braintree"), _terminated("recurly", "c1"), later)
    inp = frames(spark, subscription_dim=base)
    day = D(2021, 5, 1)
    assert _merged_row(report.funnel_report_merged(inp, CFG), day)["terminations"] == 1
    assert _merged_row(report.funnel_report_true_counts(inp, CFG), day)["terminations"] == 2
    stacked = report.funnel_report_stacked(inp, CFG).where(F.col("calendar_date") == F.lit(day))
    assert sorted(r.terminations for r in stacked.collect()) == [1, 1]
    three = frames(spark, subscription_dim=subs(*base, _terminated("recurly", "c2")))
    assert _merged_row(report.funnel_report_merged(three, CFG), day)["terminations"] == 3


def test_newer_record_hides_older_termination(spark):
    inp = frames(spark, subscription_dim=subs(
        _terminated("recurly", "c1", start="2021-01-01", end="2021-05-01"),
        dict(recurly_subscription_id="c1", subscription_start_date=ts("2021-05-01"), dim_geo_network_key=99),
    ))
    assert S.terminations_per_contract(inp, CFG).count() == 0
    out = report.funnel_report_merged(inp, CFG)
    assert out.where(F.col("terminations") > 0).count() == 0


def test_null_contract_ids(spark):
    # Two terminated recurly records with no contract id, and a later start setting the
    # data's latest start date.
    inp = frames(spark, subscription_dim=subs(
        _terminated("recurly", None, start="2021-01-01", end="2021-05-01"),
        _terminated("recurly", None, start="2021-02-01", end="2021-06-01"),
        dict(subscription_start_date=ts("2022-06-01")),
    ))
    assert report.funnel_report_merged(inp, CFG).where(F.col("terminations") > 0).count() == 0
    got = rows(S.daily_terminations_stacked(inp, CFG), "platform_group", "calendar_date", "terminations")
    assert got == [("other", D(2021, 6, 1), 1)]
    ranks = rows(enrich.enrich_subscriptions_stacked(inp, CFG), "dim_subscription_key", "contract_rank")
    assert ranks == [(1, 2), (2, 1)]


def test_never_paid_counts_under_null_date(spark):
    inp = frames(spark, subscription_dim=subs(dict(), dict(subscription_start_date=ts("2022-06-01"))))
    merged = report.funnel_report_merged(inp, CFG).where(
        F.col("calendar_date").isNull() & (F.col("period") == "Current Year")
    )
    assert [r.total_subs_payment for r in merged.collect()] == [2]
    assert S.daily_payments_distinct(inp, CFG).count() == 0


def test_prior_year_cutoff(spark):
    # A session, a signup, a start and a termination on T - 180 days.
    inp = frames(
        spark,
        web_sessions=[dict(sessionid="s1", fullvisitorid="v1", visitid=1, date_aest=ts("2021-12-17"),
                           date=20211217, geonetwork_country="Australia")],
        user_signups=[dict(dim_user_key=1, sessionid="s1", signup_date=ts("2021-12-17 13:00"),
                           signup_source="web")],
        subscription_dim=subs(
            dict(subscription_start_date=ts("2021-12-17")),
            _terminated("braintree", start="2021-01-01", end="2021-12-17"),
        ),
    )
    day = report.funnel_report_merged(inp, CFG).where(
        (F.col("calendar_date") == F.lit(D(2022, 12, 17))) & (F.col("period") == "Last Year")
    )
    totals = day.agg(*[F.sum(c).alias(c) for c in ("sessions_ly", "signups_ly", "total_subs_ly")]).first()
    assert tuple(totals) == (1, 1, 1)
    starts = report.funnel_report_merged(inp, CFG).where(F.col("total_subs_ly") > 0).collect()
    assert sorted(s.calendar_date for s in starts) == [D(2022, 1, 1), D(2022, 12, 17)]
    assert report.funnel_report_merged(inp, CFG).where(F.col("terminations_ly") > 0).count() == 0


def test_signup_window_bounds(spark):
    inp = frames(spark, user_signups=[
        dict(dim_user_key=i, sessionid=None, signup_date=ts(d), signup_source="web")
        for i, d in enumerate(["2018-12-31", "2019-01-01", "2022-06-14", "2022-06-15"])
    ])
    got = [r.calendar_date for r in T.daily_signups(inp, CFG).collect()]
    assert sorted(got) == [D(2019, 1, 1), D(2022, 6, 14)]


def test_leap_day_shift(spark):
    sessions = [dict(sessionid=f"s{i}", fullvisitorid="v1", visitid=i, date_aest=ts(d), date=int(d.replace("-", "")),
                     geonetwork_country="Australia") for i, d in enumerate(["2020-02-28", "2020-02-29"])]
    inp = frames(spark, web_sessions=sessions)
    r = _merged_row(report.funnel_report_merged(inp, CFG), D(2021, 2, 28), "Last Year")
    assert (r["sessions_ly"], r["visitors_ly"]) == (2, 1)
    shifted = T.shift_prior_traffic(inp, CFG).where(F.col("calendar_date") == F.lit(D(2021, 2, 28)))
    assert sorted((r.sessions_ly, r.visitors_ly) for r in shifted.collect()) == [(1, 1), (1, 1)]
    mar1 = T.prior_year_traffic(inp, CFG.replace(leap_day="mar1"))
    assert sorted(r.calendar_date for r in mar1.collect()) == [D(2021, 2, 28), D(2021, 3, 1)]


def test_repeated_attribution_multiplies(spark):
    inp = frames(
        spark,
        web_sessions=[dict(sessionid="s1", fullvisitorid="v1", visitid=1, date_aest=ts("2021-03-01"),
                           date=20210301, geonetwork_country="Australia")],
        session_channel=[dict(sessionid="s1", channel="Direct", sub_channel="Direct", channel_detail="App")] * 2,
        user_signups=[dict(dim_user_key=1, sessionid="s1", signup_date=ts("2021-03-01 13:00"), signup_source="web")],
    )
    r = _merged_row(report.funnel_report_merged(inp, CFG), D(2021, 3, 1))
    assert (r["sessions"], r["signups"]) == (2, 4)
    assert [x.sessions for x in T.daily_traffic_distinct(inp, CFG).collect()] == [1]
    assert [x.signups for x in T.daily_signups_total(inp, CFG).collect()] == [2]


def test_signup_whose_session_is_cut_off_keeps_channel(spark):
    inp = frames(
        spark,
        web_sessions=[dict(sessionid="s1", fullvisitorid="v1", visitid=1, date_aest=ts("2022-06-14 23:50"),
                           date=20220615, geonetwork_country="Australia")],
        session_channel=[dict(sessionid="s1", channel="Direct", sub_channel="Direct", channel_detail="App")],
        user_signups=[dict(dim_user_key=1, sessionid="s1", signup_date=ts("2022-06-14 23:55"), signup_source="web")],
    )
    got = rows(T.daily_signups(inp, CFG), "calendar_date", "channel", "geonetwork_country", "signups")
    assert got == [(D(2022, 6, 14), "Direct", None, 1)]


def test_orphan_geo_key(spark):
    inp = frames(spark, subscription_dim=subs(dict(dim_geo_network_key=42), dict(subscription_start_date=ts("2022-06-01"))))
    assert S.daily_starts(inp, CFG).where(F.col("calendar_date") == F.lit(D(2021, 3, 1))).count() == 0
    got = rows(S.daily_starts_distinct(inp, CFG), "calendar_date", "geonetwork_country", "total_subs")
    assert got == [(D(2021, 3, 1), None, 1)]


def test_sign_typo_offset_gives_no_starts(spark):
    inp = frames(spark, subscription_dim=subs(dict(), dict(subscription_start_date=ts("2022-06-01"))))
    assert S.daily_starts_distinct(inp, CFG.replace(starts_year_offset=2)).count() == 0
    assert S.daily_starts_distinct(inp, CFG).count() == 1


def test_returning_payment_last_year(spark):
    inp = frames(spark, subscription_dim=subs(dict(
        is_first_subscription=False, first_successful_non_trivial_payment_date_aet=ts("2021-03-01"),
    )))
    r = _merged_row(report.funnel_report_merged(inp, CFG), D(2022, 3, 1), "Last Year")
    # The shifted start shares the key, so its row pads first_subs_payment_ly with 0.
    assert (r["return_subs_payment_ly"], r["first_subs_payment_ly"], r["return_subs_ly"]) == (1, 0, 1)


def test_empty_inputs(spark):
    inp = frames(spark, channel_dim=[], geo_network=[])
    merged = report.funnel_report_merged(inp, CFG)
    stacked = report.funnel_report_stacked(inp, CFG)
    assert merged.count() == 0 and stacked.count() == 0
    assert len(merged.columns) == 42 and len(stacked.columns) == 41

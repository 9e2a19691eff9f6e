"""Approximate and learned queries, checked against exact or held-out answers."""

from __future__ import annotations

import dataclasses
import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from builders import frames, ts
from subfunnel import jobs, schema as sc
from subfunnel.config import ReportConfig
from subfunnel.operators import enrich, traffic as T
from subfunnel.plans import models
from subfunnel.sources.tables import load_inputs

CFG = ReportConfig()
KEYS = ["calendar_date", "channel", "sub_channel", "channel_detail", "geonetwork_country"]


def test_approx_daily_visitors_within_bound(spark, sf001):
    approx = jobs.approx_daily_visitors(spark, sf001)
    exact = jobs.daily_traffic(spark, sf001)
    joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in KEYS], "full_outer")
    rows = joined.select(approx["sessions"].alias("a_s"), exact["sessions"].alias("e_s"),
                         "visitors_approx", "visitors").collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        assert r.a_s == r.e_s
        assert abs(r.visitors_approx - r.visitors) <= max(2, 0.05 * r.visitors)
        assert (r.visitors_approx == 0) == (r.visitors == 0)


def test_approx_monthly_visitors_within_bound(spark, sf001):
    approx = jobs.approx_monthly_visitors(spark, sf001)
    attributed = T.attributed_sessions(load_inputs(spark, sf001), CFG).where(
        F.col("session_date") >= F.lit(CFG.current_start)
    )
    exact = attributed.groupBy(F.trunc("session_date", "month").alias("month"), "channel").agg(
        F.count_distinct("fullvisitorid").alias("exact")
    )
    rows = approx.join(exact, [approx.month == exact.month, approx.channel.eqNullSafe(exact.channel)]).collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        assert abs(r.visitors_approx - r.exact) <= max(2, 0.02 * r.exact)


def test_payment_delay_quantiles_rank_error(spark, sf001):
    got = {r.initial_plan: r for r in jobs.payment_delay_quantiles(spark, sf001).collect()}
    e = enrich.enrich_subscriptions(load_inputs(spark, sf001), CFG).where(
        (F.col("plan_change") == F.lit(False)) & (F.col("start_date") >= F.lit(CFG.current_start))
        & (F.col("start_date") < F.lit(CFG.as_of)) & F.col("non_trivial_payment_date").isNotNull()
    ).select("initial_plan", F.datediff("non_trivial_payment_date", "start_date").alias("d"))
    delays: dict = {}
    for r in e.collect():
        delays.setdefault(r.initial_plan, []).append(r.d)
    assert set(got) == set(delays)
    for plan, ds in delays.items():
        ds.sort()
        n = len(ds)
        assert got[plan].records == n
        tol = max(1, 0.01 * n)
        for q, value in ((0.5, got[plan].p50_days), (0.9, got[plan].p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(ds) if d == value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol


def test_churn_scores_rank_held_out_records(spark):
    from conftest import data_dir

    base = data_dir("sf0.1")
    inputs = load_inputs(spark, base)
    scores = models.churn_risk_scores(inputs, CFG)
    labels = models.churn_labelled(inputs, CFG).select(enrich.SUB_KEY, "label")
    scored = scores.join(labels, enrich.SUB_KEY)
    n = scored.count()
    assert n >= 1000
    assert scored.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label").evaluate(scored)
    assert auc >= 0.65, auc


def test_signup_propensity_held_out(spark):
    from conftest import data_dir

    import datetime as dt

    inputs = load_inputs(spark, data_dir("sf0.1"))
    horizon = 180
    cutoff = CFG.as_of - dt.timedelta(days=horizon)
    # Fit on history up to a half-year before the cutoff; score the following period.
    model = models.fit_signup_model(inputs, CFG, cutoff - dt.timedelta(days=horizon), horizon)
    held_out = models.signup_training_set(inputs, CFG, cutoff, horizon)
    scored = model.transform(held_out).withColumn("score", models.positive_probability())
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc >= 0.6, auc


def test_signup_propensity_output(spark, sf001):
    out = jobs.signup_propensity(spark, sf001)
    assert out.columns == ["fullvisitorid", "sessions", "signed_up", "propensity"]
    assert out.where((F.col("propensity") < 0) | (F.col("propensity") > 1)).count() == 0
    assert out.count() == out.select("fullvisitorid").distinct().count()


def test_signup_propensity_reads_each_session_once(spark, sf0001):
    inputs = load_inputs(spark, sf0001)
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def seen(visit):
        read.add(1)
        return True

    counted = dataclasses.replace(inputs, web_sessions=inputs.web_sessions.where(seen("visitid")))
    models.signup_propensity(counted).collect()
    assert 0 < read.value <= inputs.web_sessions.count()


def test_visitor_histories_up_to_two_days(spark):
    session = lambda sid, visitor, at, pages: dict(
        sessionid=sid, fullvisitorid=visitor, visitid=1, date_aest=ts(at), date=1, pageviews=pages, geonetwork_country=sid)
    inputs = frames(spark, **{
        sc.WEB_SESSIONS: [
            session("a", "v", "2022-01-01 10:00", 2), session("b", "v", "2022-01-01 11:00", None),
            session("c", "v", "2022-02-01 00:00", 5), session("d", "v", "2022-03-01 00:00", 7),
            session("e", "late", "2022-03-01 00:00", 1), session("f", "new", "2022-02-02 00:00", 1)],
        sc.SESSION_CHANNEL: [dict(sessionid="a", channel="Email"), dict(sessionid="a", channel="Ads"), dict(sessionid="c", channel="Ads")],
        # Through a session after the histories' end, and one too late to count.
        sc.USER_SIGNUPS: [
            dict(dim_user_key=1, sessionid="d", signup_date=ts("2022-02-01 00:00")),
            dict(dim_user_key=2, sessionid="f", signup_date=ts("2022-03-01 00:00"))],
    })
    histories = models.visitor_histories(inputs, ts("2022-02-01").date(), ts("2022-03-01").date())
    got = {r.fullvisitorid: r.asDict(recursive=True) for r in histories.collect()}
    assert set(got) == {"v", "new"}
    assert got["v"] == dict(
        fullvisitorid="v", earlier_rows=2, earlier_pages=2, earlier_attributed=1, earlier_days=1,
        later_rows=3, later_pages=7, later_attributed=2, later_days=2, joined=False, joins=True,
        first=dict(at=ts("2022-01-01 10:00"), channel="Ads", country="a"))
    assert (got["new"]["earlier_rows"], got["new"]["later_rows"], got["new"]["joins"]) == (0, 1, False)

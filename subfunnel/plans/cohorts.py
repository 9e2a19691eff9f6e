"""Cohort and conversion analyses of subscriptions, signups and coupons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subfunnel.config import ReportConfig
from subfunnel.functions.dates import key_to_date
from subfunnel.operators import enrich, ranking
from subfunnel.sources.tables import Inputs


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d)


def termination_cohorts(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Start cohorts by month and plan, split by the number of calendar months from the
    start month to the end month (NULL while open or ending on or after ``as_of``)."""
    e = enrich.enrich_subscriptions(inputs, cfg, ranked=False)
    rows = e.where((F.col("plan_change") == F.lit(False)) & (F.col("start_date") < F.lit(cfg.as_of)))
    ended = F.col("termination_date") < F.lit(cfg.as_of)
    months = F.when(ended, _month_index(F.col("termination_date")) - _month_index(F.col("start_date")))
    return rows.groupBy(
        F.trunc("start_date", "month").alias("start_month"), "initial_plan", months.cast("int").alias("months_to_end")
    ).agg(F.count(F.lit(1)).alias("subscriptions"))


def trial_conversion_by_month(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Trial starts per month and channel, and how many paid above the trivial amount
    before ``as_of`` (at all, and within 30 days of the start)."""
    e = enrich.enrich_subscriptions(inputs, cfg, extra=("subscription_started_on_trial",), ranked=False)
    rows = e.where(
        F.col("subscription_started_on_trial").eqNullSafe(True)
        & (F.col("plan_change") == F.lit(False)) & (F.col("start_date") < F.lit(cfg.as_of))
    )
    paid = F.col("non_trivial_payment_date") < F.lit(cfg.as_of)
    fast = paid & (F.col("non_trivial_payment_date") <= F.date_add("start_date", 30))
    return rows.groupBy(F.trunc("start_date", "month").alias("start_month"), "channel").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count(F.when(paid, 1)).alias("converted"),
        F.count(F.when(fast, 1)).alias("converted_30d"),
    )


def contract_history(inputs: Inputs) -> DataFrame:
    """One row per contract id: record counts, first and latest start, and the latest
    record's platform, plan and state (latest start, ties to the larger key).

    The latest record is picked by a ``max`` over a struct, an aggregate combined
    map-side, so a contract with very many records never gathers on one task."""
    subs = inputs.subscription_dim.where(F.col(enrich.CONTRACT).isNotNull())
    start = F.col(enrich.START)
    latest = F.max(F.struct(
        start.isNull().alias("n"), start.alias("s"), F.col(enrich.SUB_KEY).alias("k"),
        F.col("subscription_platform").alias("platform"), F.col("initial_plan").alias("plan"),
        F.col("termination_date").isNotNull().alias("ended"),
    ))
    agg = subs.groupBy(enrich.CONTRACT).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("termination_date").alias("ended_records"),
        F.min(start).alias("first_start"), F.max(start).alias("latest_start"),
        latest.alias("_l"),
    )
    return agg.select(
        enrich.CONTRACT, "records", "ended_records", "first_start", "latest_start",
        F.col("_l.platform").alias("latest_platform"), F.col("_l.plan").alias("latest_plan"),
        F.col("_l.ended").alias("latest_terminated"),
    )


def coupon_type_mix(daily_starts: DataFrame) -> DataFrame:
    """Monthly starts per acquisition offer and each offer's share of the month."""
    per_offer = daily_starts.groupBy(
        F.trunc("calendar_date", "month").alias("month"), "coupon_type_first_invoice"
    ).agg(F.coalesce(F.sum("total_subs"), F.lit(0)).cast("long").alias("starts"))
    month_total = F.sum("starts").over(Window.partitionBy("month"))
    return per_offer.select(
        "month", "coupon_type_first_invoice", "starts",
        F.when(month_total != 0, F.col("starts") / month_total).cast("double").alias("share"),
    )


def signup_to_subscription_conversion(inputs: Inputs) -> DataFrame:
    """Per month of each user's first signup: users, users who started a subscription
    at or after that signup, and those who did within 30 days."""
    firsts = inputs.user_signups.where(F.col("signup_date").isNotNull()).groupBy("dim_user_key").agg(
        F.min("signup_date").alias("first_signup")
    )
    starts = inputs.subscription_dim.select("dim_user_key", "subscription_start_date")
    joined = firsts.join(starts, "dim_user_key", "left")
    after = F.col("subscription_start_date") >= F.col("first_signup")
    soon = after & (F.col("subscription_start_date") <= F.col("first_signup") + F.expr("INTERVAL 30 DAYS"))
    per_user = joined.groupBy("dim_user_key", "first_signup").agg(
        F.max(F.coalesce(after, F.lit(False))).alias("converted"),
        F.max(F.coalesce(soon, F.lit(False))).alias("converted_30d"),
    )
    return per_user.groupBy(F.trunc(F.to_date("first_signup"), "month").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("converted"), 1)).alias("converted_users"),
        F.count(F.when(F.col("converted_30d"), 1)).alias("converted_30d"),
    )


def coupon_redemptions_daily(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Couponed transactions per day and coupon type: rows, distinct subscriptions and
    the exact billed amount, refunds included."""
    tx = enrich.couponed_transactions(inputs, cfg).select(
        key_to_date(F.col("dim_date_key")).alias("day"), "coupon_type", enrich.SUB_KEY, "amount_usd"
    )
    per_sub = tx.groupBy("day", "coupon_type", enrich.SUB_KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount_usd").alias("_amount")
    )
    return per_sub.groupBy("day", "coupon_type").agg(
        F.sum("_n").alias("transactions"),
        F.count(enrich.SUB_KEY).alias("subscriptions"),
        F.sum("_amount").cast("decimal(22,2)").alias("amount_usd"),
    )


def payment_delay_quantiles(inputs: Inputs, cfg: ReportConfig = ReportConfig(), accuracy: int = 10000) -> DataFrame:
    """Per plan: records that paid above the trivial amount, and approximate median and
    90th percentile of days from start to that payment (rank error at most
    ``1 / accuracy`` of the plan's records)."""
    e = enrich.enrich_subscriptions(inputs, cfg, ranked=False)
    rows = e.where(
        (F.col("plan_change") == F.lit(False)) & (F.col("start_date") >= F.lit(cfg.current_start))
        & (F.col("start_date") < F.lit(cfg.as_of)) & F.col("non_trivial_payment_date").isNotNull()
    )
    delay = F.datediff("non_trivial_payment_date", "start_date")
    q = F.percentile_approx(delay, [0.5, 0.9], accuracy)
    return rows.groupBy("initial_plan").agg(F.count(F.lit(1)).alias("records"), q.alias("_q")).select(
        "initial_plan", "records", F.col("_q")[0].cast("int").alias("p50_days"), F.col("_q")[1].cast("int").alias("p90_days")
    )


def contract_plan_changes(inputs: Inputs) -> DataFrame:
    """Per month and (from plan, to plan): how often a contract's record carries another
    initial plan than the contract's record before it, and how many of those records are
    flagged as plan changes.

    Records of a contract are ordered by start (a NULL start counts as latest), ties to
    the larger key; the month is the later record's start month. Consecutive records
    are paired by a join on (contract, position), which hashes on both columns, so a
    contract with a large share of all records is spread over many tasks; the
    numbering itself splits such contracts the same way (:func:`ranking.sequence`).
    """
    contract, start, key = enrich.CONTRACT, enrich.START, enrich.SUB_KEY
    subs = inputs.subscription_dim.where(F.col(contract).isNotNull()).select(
        key, contract, start, "initial_plan", "plan_change"
    )
    order = [F.desc_nulls_first(start), F.desc(key), F.asc_nulls_first("initial_plan"),
             F.asc_nulls_first("plan_change")]
    numbered = ranking.sequence(subs, contract, F.to_date(start), order, "_pos", newest_first=True)
    later = numbered.select(
        contract, "_pos", F.col(start).alias("_start"), F.col("initial_plan").alias("to_plan"), "plan_change"
    )
    earlier = numbered.select(
        contract, (F.col("_pos") - 1).alias("_pos"), F.col("initial_plan").alias("from_plan")
    )
    pairs = later.join(earlier, [contract, "_pos"])
    changed = pairs.where(~F.col("from_plan").eqNullSafe(F.col("to_plan")))
    return changed.groupBy(
        F.trunc(F.to_date("_start"), "month").alias("month"), "from_plan", "to_plan"
    ).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("plan_change").eqNullSafe(True), 1)).alias("flagged_plan_change"),
    )

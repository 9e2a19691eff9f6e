"""What subscriptions of an acquisition channel bring in over their lifetime."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subfunnel.config import ReportConfig
from subfunnel.functions.dates import key_to_date
from subfunnel.operators.enrich import CONTRACT, START, SUB_KEY
from subfunnel.sources.tables import Inputs

COHORT = ["start_month", "channel"]


def subscription_cohorts(inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """(record, first, start_month, channel) for every record of a subscription that first
    started in the report's window through a known channel.

    A subscription is a contract, or a record without one; ``first`` marks its first record
    (ties: the smaller key), whose start month and channel hold for all of its records.
    """
    records = inputs.subscription_dim.select(SUB_KEY, CONTRACT, START, "dim_channel_key")
    firsts = records.where(F.col(CONTRACT).isNotNull()).groupBy(CONTRACT).agg(
        F.min(F.struct(START, SUB_KEY, "dim_channel_key")).alias("origin"))
    alone = records.where(F.col(CONTRACT).isNull()).select(
        SUB_KEY, F.struct(START, SUB_KEY, "dim_channel_key").alias("origin"))
    origins = records.select(SUB_KEY, CONTRACT).join(firsts, CONTRACT).select(SUB_KEY, "origin").union(alone)
    day = F.to_date(f"origin.{START}")
    in_window = (day >= F.lit(cfg.current_start)) & (day < F.lit(cfg.as_of))
    channels = inputs.channel_dim.select("dim_channel_key", "channel")
    return origins.where(in_window).withColumn("dim_channel_key", F.col("origin.dim_channel_key")).join(
        channels, "dim_channel_key",
    ).select(
        F.col(SUB_KEY).alias("record"), (F.col(SUB_KEY) == F.col(f"origin.{SUB_KEY}")).alias("first"),
        F.trunc(day, "month").alias("start_month"), "channel")


def channel_lifetime_revenue(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Revenue of each cohort (start month, channel) in every month since its start.

    Refunds count against the month in which they are booked. Months without transactions
    have rows too, so cohorts can be compared at equal age.
    """
    cohorts = subscription_cohorts(inputs, cfg)
    sizes = cohorts.where("first").groupBy(*COHORT).agg(F.count("*").alias("subscriptions"))
    month = F.lit(cfg.as_of.replace(day=1))
    ages = F.sequence(F.lit(0), F.months_between(month, "start_month").cast("int"))
    grid = sizes.select(*COHORT, "subscriptions", F.explode(ages).alias("month_number"))

    paid = F.trunc(key_to_date(F.col("dim_date_key")), "month")
    billed = inputs.subscription_transactions.where(F.col("dim_date_key") < F.lit(cfg.as_of_key)).select(
        F.col(SUB_KEY).alias("record"), paid.alias("month"), "amount_usd")
    # Summed per record first: a record's transactions needn't meet its cohort one by one.
    billed = billed.where(F.col("month").isNotNull()).groupBy("record", "month").agg(F.sum("amount_usd").alias("amount_usd"))
    revenue = billed.join(cohorts, "record").where(F.col("month") >= F.col("start_month")).groupBy(
        *COHORT, F.months_between("month", "start_month").cast("int").alias("month_number"),
    ).agg(F.sum("amount_usd").cast("decimal(22,2)").alias("revenue_usd"))

    matched = [grid[c].eqNullSafe(revenue[c]) for c in [*COHORT, "month_number"]]
    amount = F.coalesce(revenue["revenue_usd"], F.lit(0).cast("decimal(22,2)"))
    filled = grid.join(revenue, matched, "left").select(*[grid[c] for c in grid.columns], amount.alias("revenue_usd"))
    so_far = F.sum("revenue_usd").over(Window.partitionBy(*COHORT).orderBy("month_number"))
    return filled.withColumn("cumulative_usd", so_far.cast("decimal(22,2)")).select(
        *COHORT, "month_number", "subscriptions", "revenue_usd", "cumulative_usd",
        (F.col("cumulative_usd").cast("double") / F.col("subscriptions")).alias("usd_per_subscription"))

"""Data-quality diagnostics of the inputs: what the report silently drops or multiplies.

Each is a plain aggregation over whole tables, combined map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subfunnel.functions.dates import key_to_date
from subfunnel.operators.ranking import union_all
from subfunnel.sources.tables import Inputs

SID = "sessionid"


def dimension_orphans(inputs: Inputs) -> DataFrame:
    """References to channel, geo and coupon keys that match no dimension row, with
    how many rows reference them and over which dates."""
    subs = inputs.subscription_dim.select(
        "dim_channel_key", "dim_geo_network_key", F.to_date("subscription_start_date").alias("day")
    )
    channel = subs.join(inputs.channel_dim.select("dim_channel_key"), "dim_channel_key", "left_anti")
    geo = subs.join(inputs.geo_network.select("dim_geo_network_key"), "dim_geo_network_key", "left_anti")
    tx = inputs.subscription_transactions.where(F.col("dim_coupon_key") > 0).select(
        "dim_coupon_key", key_to_date(F.col("dim_date_key")).alias("day")
    )
    coupon = tx.join(inputs.coupon_dim.select("dim_coupon_key"), "dim_coupon_key", "left_anti")
    parts = [
        (channel, "channel", "dim_channel_key"),
        (geo, "geo", "dim_geo_network_key"),
        (coupon, "coupon", "dim_coupon_key"),
    ]
    return union_all([
        df.groupBy(F.lit(name).alias("dimension"), F.col(key).alias("orphan_key")).agg(
            F.count(F.lit(1)).alias("rows"), F.min("day").alias("first_date"), F.max("day").alias("last_date")
        )
        for df, name, key in parts
    ])


def attribution_multiplicity(inputs: Inputs) -> DataFrame:
    """Session ids whose session rows or attribution rows are not exactly one."""
    sessions = inputs.web_sessions.groupBy(SID).agg(F.count(F.lit(1)).alias("session_rows"))
    # Distinct (channel, sub_channel, channel_detail) per session in two aggregations;
    # grouping treats NULL as equal to NULL.
    triples = inputs.session_channel.groupBy(SID, "channel", "sub_channel", "channel_detail").agg(
        F.count(F.lit(1)).alias("_n")
    )
    attributions = triples.groupBy(SID).agg(
        F.sum("_n").alias("attribution_rows"), F.count(F.lit(1)).alias("distinct_attributions")
    )
    joined = sessions.join(attributions, SID, "full_outer").select(
        SID,
        F.coalesce("session_rows", F.lit(0)).alias("session_rows"),
        F.coalesce("attribution_rows", F.lit(0)).alias("attribution_rows"),
        F.coalesce("distinct_attributions", F.lit(0)).cast("long").alias("distinct_attributions"),
    )
    return joined.where((F.col("session_rows") != 1) | (F.col("attribution_rows") != 1))


def signup_session_coverage(inputs: Inputs) -> DataFrame:
    """Per signup month: signups without a session id, with an unknown session, or with
    a session that has no attribution."""
    known = inputs.web_sessions.select(SID).distinct().withColumn("_known", F.lit(True))
    attributed = inputs.session_channel.select(SID).distinct().withColumn("_attr", F.lit(True))
    signups = inputs.user_signups.select(SID, F.trunc(F.to_date("signup_date"), "month").alias("signup_month"))
    joined = signups.join(known, SID, "left").join(attributed, SID, "left")
    has_sid = F.col(SID).isNotNull()
    known_c = F.col("_known").eqNullSafe(True)
    return joined.groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("signups"),
        F.count(F.when(~has_sid, 1)).alias("no_session"),
        F.count(F.when(has_sid & ~known_c, 1)).alias("unknown_session"),
        F.count(F.when(known_c & ~F.col("_attr").eqNullSafe(True), 1)).alias("unattributed"),
    )


def session_date_key_mismatch(inputs: Inputs) -> DataFrame:
    """Per (local start day, key day): sessions whose integer date key names another
    day than their local start time, or where either is missing or invalid."""
    days = inputs.web_sessions.select(
        F.to_date("date_aest").alias("session_date"), key_to_date(F.col("date")).alias("key_date")
    )
    agree = F.coalesce(F.col("session_date") == F.col("key_date"), F.lit(False))
    return days.where(~agree).groupBy("session_date", "key_date").agg(F.count(F.lit(1)).alias("sessions"))


def top_visitors(inputs: Inputs, n: int = 100) -> DataFrame:
    """The ``n`` visitors with the most session rows and their share of all rows.

    Counts are combined map-side; the ranking keeps only ``n`` rows per partition before
    gathering them, so no task ever holds more than ``n`` candidates per partition."""
    total = inputs.web_sessions.agg(F.count(F.lit(1)).alias("_all")).scalar()
    counts = inputs.web_sessions.where(F.col("fullvisitorid").isNotNull()).groupBy("fullvisitorid").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    order = [F.desc("sessions"), F.asc("fullvisitorid")]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "fullvisitorid", "sessions",
        (F.col("sessions") / total).cast("double").alias("share"),
    )

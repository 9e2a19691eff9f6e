"""Credit for signups among the channels of the sessions that led to them.

A visitor such as a crawler may hold a large share of all sessions and take part in many
signups. So signups aren't paired with sessions: each looks up how many touches its
visitor had up to the two ends of its look-back time. These running counts are built day
by day, which spreads a visitor over its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subfunnel.config import ReportConfig
from subfunnel.functions.dates import in_ts_window
from subfunnel.sources.tables import Inputs

SID = "sessionid"
#: A visitor's touches in one channel. Sessions recorded under several visitors have these
#: together as their owner, so that they count once for a user who was all of them.
TRACK = ["owner", "channel"]


def first_signups(inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """(dim_user_key, sessionid, signup_date) of every user's earliest signup (ties: the
    smallest session id, a missing one last), where it lies in the report's window."""
    order = F.struct("signup_date", F.col(SID).isNull().alias("no_session"), SID)
    firsts = inputs.user_signups.where(F.col("signup_date").isNotNull()).groupBy("dim_user_key").agg(F.min(order).alias("first"))
    return firsts.select("dim_user_key", f"first.{SID}", "first.signup_date").where(
        in_ts_window(F.col("signup_date"), cfg.current_start, cfg.as_of))


def _period(at: str, lookback: dt.timedelta) -> Column:
    """Number of the period of about the look-back time's length that holds a moment."""
    return F.floor(F.unix_date(F.to_date(at)) / F.lit(max(1, lookback.days)))


def _people(signups: DataFrame, sessions: DataFrame, lookback: dt.timedelta) -> DataFrame:
    """(dim_user_key, opens, closes, fullvisitorid, period): each signup with its visitors,
    the two ends of its look-back time and the periods that this touches."""
    visitors = sessions.where(F.col("fullvisitorid").isNotNull()).select(SID, "fullvisitorid")
    people = signups.join(visitors, SID).select(
        "dim_user_key", (F.col("signup_date") - F.lit(lookback)).alias("opens"), F.col("signup_date").alias("closes"), "fullvisitorid")
    periods = F.sequence(_period("opens", lookback), _period("closes", lookback))
    return people.distinct().withColumn("period", F.explode(periods))


def touches(inputs: Inputs, people: DataFrame, lo: dt.date, hi: dt.date, lookback: dt.timedelta) -> DataFrame:
    """(owner, channel, at, n): distinct sessions of an owner and channel that start at one
    moment, from ``lo`` up to before ``hi``. ``owner`` lists the session's visitors. Sessions
    in periods where their visitor has no signup to look back from are left out, which are
    most."""
    near = ["fullvisitorid", "period"]
    sessions = inputs.web_sessions.where(in_ts_window(F.col("date_aest"), lo, hi) & F.col("fullvisitorid").isNotNull()).select(
        SID, F.col("date_aest").alias("at"), "fullvisitorid", _period("date_aest", lookback).alias("period"))
    owned = sessions.join(people.select(*near).distinct(), near, "left_semi").groupBy(SID, "at").agg(
        F.sort_array(F.collect_set("fullvisitorid")).alias("owner"))
    # In a struct, as a set of plain values would lose a NULL channel.
    channels = inputs.session_channel.groupBy(SID).agg(F.collect_set(F.struct("channel")).alias("channels"))
    return owned.join(channels, SID, "left").select("owner", F.explode_outer("channels.channel").alias("channel"), "at").groupBy(
        *TRACK, "at").agg(F.count("*").alias("n"))


def _lookups(people: DataFrame, touched: DataFrame, lookback: dt.timedelta) -> DataFrame:
    """(dim_user_key, opens, closes, owner, channel): each signup with every track that its
    visitors have in the periods of its look-back time."""
    tracks = touched.select(*TRACK, _period("at", lookback).alias("period")).distinct()
    member = tracks.withColumn("fullvisitorid", F.explode("owner"))
    return people.join(member, ["fullvisitorid", "period"]).select("dim_user_key", "opens", "closes", *TRACK).distinct()


def _counts_until(touched: DataFrame, lookups: DataFrame) -> DataFrame:
    """For each lookup and track: the touches in its time, and moment and number of the
    first and of the last of them."""
    instant = F.struct("at", "n")
    nothing = F.lit(None).cast("long")

    def end(side: str, order: int) -> DataFrame:
        return lookups.select(*TRACK, F.col(side).alias("at"), nothing.alias("n"), F.lit(order).alias("order"), "dim_user_key")

    # At one moment: a look-back that opens there, the touches, one that closes there.
    rows = touched.select(*TRACK, "at", "n", F.lit(1).alias("order"), nothing.alias("dim_user_key")).union(
        end("opens", 0)).union(end("closes", 2)).withColumn("day", F.to_date("at"))
    touch = F.when(F.col("n").isNotNull(), instant)

    by_day = Window.partitionBy(*TRACK).orderBy("day")
    earlier, later = by_day.rowsBetween(Window.unboundedPreceding, -1), by_day.rowsBetween(1, Window.unboundedFollowing)
    days = rows.groupBy(*TRACK, "day").agg(F.sum("n").alias("n"), F.min(touch).alias("first"), F.max(touch).alias("last")).select(
        *TRACK, "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.max("last").over(earlier).alias("last_before"), F.min("first").over(later).alias("first_after"))

    in_day = Window.partitionBy(*TRACK, "day").orderBy("at", "order")
    until, since = in_day.rowsBetween(Window.unboundedPreceding, 0), in_day.rowsBetween(0, Window.unboundedFollowing)
    placed = rows.select(
        *TRACK, "day", "order", "dim_user_key", F.coalesce(F.sum("n").over(until), F.lit(0)).alias("n_in_day"),
        F.max(touch).over(until).alias("last_in_day"), F.min(touch).over(since).alias("first_in_day"),
    ).where("dim_user_key is not null")
    same = placed["day"].eqNullSafe(days["day"])
    for name in TRACK:
        same &= placed[name].eqNullSafe(days[name])
    found = placed.join(days, same).select(
        *[placed[c] for c in TRACK], "dim_user_key", "order", (F.col("n_before") + F.col("n_in_day")).alias("count"),
        F.coalesce("first_in_day", "first_after").alias("first"), F.coalesce("last_in_day", "last_before").alias("last"))
    opens, closes = F.col("order") == 0, F.col("order") == 2
    return found.groupBy("dim_user_key", *TRACK).agg(
        (F.max(F.when(closes, F.col("count"))) - F.max(F.when(opens, F.col("count")))).alias("n"),
        F.max(F.when(opens, F.col("first"))).alias("first"), F.max(F.when(closes, F.col("last"))).alias("last"),
    ).where("n > 0")


def signup_touch_attribution(
    inputs: Inputs, cfg: ReportConfig = ReportConfig(), lookback: dt.timedelta = dt.timedelta(days=30),
) -> DataFrame:
    """Per signup month and channel, the signups credited to the channel of the first touch,
    of the last touch, and to all touches in equal parts.

    Touches are the sessions of the signup's visitors within ``lookback`` before it. Touches
    at the same moment share the first or last credit. A signup without touches is credited
    to the NULL channel, as are sessions without attribution.
    """
    signups = first_signups(inputs, cfg)
    people = _people(signups, inputs.web_sessions, lookback)
    touched = touches(inputs, people, cfg.current_start - lookback - dt.timedelta(days=1), cfg.as_of, lookback)
    lookups = _lookups(people, touched, lookback)
    found = _counts_until(touched, lookups)

    # Per user and channel, and then shares of the user's credit.
    user = Window.partitionBy("dim_user_key")
    ends = found.withColumns({"first_at": F.min("first.at").over(user), "last_at": F.max("last.at").over(user)})
    counts = {
        "first_touch": F.when(F.col("first.at") == F.col("first_at"), F.col("first.n")).otherwise(0),
        "last_touch": F.when(F.col("last.at") == F.col("last_at"), F.col("last.n")).otherwise(0),
        "all_touches": F.col("n"),
    }
    counted = ends.select("dim_user_key", "channel", *[n.alias(c) for c, n in counts.items()])
    credit = counted.select("dim_user_key", "channel", *[(F.col(c) / F.sum(c).over(user)).alias(c) for c in counts])
    shared = signups.select("dim_user_key", "signup_date").join(credit, "dim_user_key", "left")
    untouched = F.col("all_touches").isNull()
    return shared.groupBy(F.trunc("signup_date", "month").alias("signup_month"), "channel").agg(
        *[F.sum(F.when(untouched, 1.0).otherwise(F.col(c))).alias(c) for c in counts])

"""Web traffic and signup families: attributed sessions, daily sessions and visitors,
and daily signups, each for any set of report periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subfunnel.config import STACKED, ReportConfig
from subfunnel.functions import periods as P
from subfunnel.schema import CHANNEL_LEVELS, TRAFFIC_DIMS
from subfunnel.sources.tables import Inputs

SID = "sessionid"


def attributed_sessions(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Sessions whose date key is before ``as_of``, each paired with every attribution
    row of its session id, or once with NULL channels when it has none.

    Both sides are large, so Spark joins them by shuffle on the session id.
    """
    sessions = inputs.web_sessions.where(F.col("date") < F.lit(cfg.as_of_key))
    joined = sessions.join(inputs.session_channel, SID, "left")
    return joined.select(
        F.to_date("date_aest").alias("session_date"), SID, "fullvisitorid", "geonetwork_country",
        *CHANNEL_LEVELS,
    )


def traffic_current_span(cfg: ReportConfig) -> P.Span:
    """Traffic has no upper date bound: the date-key cutoff already ends it, and a session
    whose key is yesterday but whose local start is today keeps its own day."""
    return P.Span(P.current_span(cfg).label, cfg.current_start, None)


def traffic(attributed: DataFrame, spans: list[P.Span], cfg: ReportConfig) -> DataFrame:
    """Session rows and distinct visitors per (period, day, channel levels, country).

    Counted in two aggregations: first per visitor, then per key. Each is combined
    map-side, so a crawler visitor or a hot channel collapses before any shuffle, and
    no distinct-count expansion is needed.
    """
    tagged = P.tag(attributed, F.col("session_date"), F.col("session_date"), spans, cfg.leap_day)
    keys = ["period", "calendar_date", *TRAFFIC_DIMS]
    per_visitor = tagged.groupBy(*keys, "fullvisitorid").agg(F.count(SID).alias("_rows"))
    return per_visitor.groupBy(*keys).agg(
        F.sum("_rows").alias("sessions"), F.count("fullvisitorid").alias("visitors")
    )


def traffic_distinct(attributed: DataFrame, spans: list[P.Span], cfg: ReportConfig) -> DataFrame:
    """Distinct sessions and distinct visitors per (period, day, channel levels, country)."""
    tagged = P.tag(attributed, F.col("session_date"), F.col("session_date"), spans, cfg.leap_day)
    return tagged.groupBy("period", "calendar_date", *TRAFFIC_DIMS).agg(
        F.count_distinct(SID).alias("sessions"), F.count_distinct("fullvisitorid").alias("visitors")
    )


def daily_traffic(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Sessions and distinct visitors per day, channel levels and country, from
    1 January three years back up to yesterday."""
    return traffic(attributed_sessions(inputs, cfg), [traffic_current_span(cfg)], cfg).drop("period")


def prior_year_traffic(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Last year's sessions and visitors, moved a year forward before grouping."""
    out = traffic(attributed_sessions(inputs, cfg), [P.prior_span(cfg)], cfg).drop("period")
    return out.withColumnsRenamed({"sessions": "sessions_ly", "visitors": "visitors_ly"})


def stacked_traffic_span(cfg: ReportConfig) -> P.Span:
    return P.Span(STACKED.current_label, cfg.stacked_start, None)


def daily_traffic_distinct(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Distinct sessions and visitors per day and dimensions over two calendar years.

    The date-key cutoff already ends the window before ``as_of``."""
    spans = [stacked_traffic_span(cfg)]
    return traffic_distinct(attributed_sessions(inputs, cfg), spans, cfg).drop("period")


def _signup_days(inputs: Inputs, spans: list[P.Span], cfg: ReportConfig) -> DataFrame:
    signups = inputs.user_signups.select(SID, F.to_date("signup_date").alias("signup_day"))
    return P.tag(signups, F.col("signup_day"), F.col("signup_day"), spans, cfg.leap_day)


def signups(inputs: Inputs, attributed: DataFrame, spans: list[P.Span], cfg: ReportConfig) -> DataFrame:
    """Signups per (period, day, channel levels, country).

    A signup pairs with every attributed session row of its session id (for the
    country) and, independently, every attribution row (for the channel levels); a side
    without a match gives one NULL row. Rather than materialise every pair, each side is
    first counted per (session id, value) and a signup contributes the product of the
    two counts. Few sessions lead to a signup, so only these are counted.
    Signups without a session id skip the joins.
    """
    tagged = _signup_days(inputs, spans, cfg)
    countries = attributed.join(tagged.select(SID), SID, "left_semi").groupBy(SID, "geonetwork_country").agg(F.count(F.lit(1)).alias("_na"))
    levels = inputs.session_channel.join(tagged.select(SID), SID, "left_semi").groupBy(SID, *CHANNEL_LEVELS).agg(F.count(F.lit(1)).alias("_nb"))
    keyed = (
        tagged.where(F.col(SID).isNotNull())
        .join(countries, SID, "left")
        .join(levels, SID, "left")
        .select(
            "period", "calendar_date", *TRAFFIC_DIMS,
            (F.coalesce(F.col("_na"), F.lit(1)) * F.coalesce(F.col("_nb"), F.lit(1))).alias("_w"),
        )
    )
    unkeyed = tagged.where(F.col(SID).isNull()).select(
        "period", "calendar_date", *[F.lit(None).cast("string").alias(c) for c in TRAFFIC_DIMS],
        F.lit(1).cast("long").alias("_w"),
    )
    return keyed.unionByName(unkeyed).groupBy("period", "calendar_date", *TRAFFIC_DIMS).agg(
        F.sum("_w").alias("signups")
    )


def daily_signups(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Signups per day, channel levels of the signup session and its country, from
    1 January three years back up to yesterday."""
    spans = [P.current_span(cfg)]
    return signups(inputs, attributed_sessions(inputs, cfg), spans, cfg).drop("period")


def prior_year_signups(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Last year's signups, moved a year forward before grouping."""
    spans = [P.prior_span(cfg)]
    out = signups(inputs, attributed_sessions(inputs, cfg), spans, cfg).drop("period")
    return out.withColumnRenamed("signups", "signups_ly")


def signups_total(inputs: Inputs, spans: list[P.Span], cfg: ReportConfig) -> DataFrame:
    """Signups per (period, day) without dimensions, as the stacked form counts them.

    Each signup counts once per session row of its id (no date-key cutoff) times once
    per attribution row, a missing side counting once; both multiplicities are
    per-session-id counts joined one-to-one.
    """
    tagged = _signup_days(inputs, spans, cfg)
    session_rows = inputs.web_sessions.join(tagged.select(SID), SID, "left_semi").groupBy(SID).agg(F.count(F.lit(1)).alias("_ns"))
    channel_rows = inputs.session_channel.join(tagged.select(SID), SID, "left_semi").groupBy(SID).agg(F.count(F.lit(1)).alias("_nc"))
    keyed = (
        tagged.where(F.col(SID).isNotNull())
        .join(session_rows, SID, "left")
        .join(channel_rows, SID, "left")
        .select("period", "calendar_date",
                (F.coalesce(F.col("_ns"), F.lit(1)) * F.coalesce(F.col("_nc"), F.lit(1))).alias("_w"))
    )
    unkeyed = tagged.where(F.col(SID).isNull()).select(
        "period", "calendar_date", F.lit(1).cast("long").alias("_w")
    )
    return keyed.unionByName(unkeyed).groupBy("period", "calendar_date").agg(F.sum("_w").alias("signups"))


def stacked_signup_span(cfg: ReportConfig) -> P.Span:
    return P.Span(STACKED.current_label, cfg.stacked_start, cfg.as_of)


def daily_signups_total(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Signups per day without dimensions over two calendar years up to yesterday."""
    return signups_total(inputs, [stacked_signup_span(cfg)], cfg).drop("period")


def shift_prior_traffic(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    return P.shift_forward(daily_traffic_distinct(inputs, cfg), ["sessions", "visitors"], cfg.leap_day)


def shift_prior_signups(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    return P.shift_forward(daily_signups_total(inputs, cfg), ["signups"], cfg.leap_day)



def approx_daily_visitors(inputs: Inputs, cfg: ReportConfig = ReportConfig(), precision: int = 14) -> DataFrame:
    """As :func:`daily_traffic`, with visitors estimated by a HyperLogLog sketch.

    Sketches combine map-side and need no per-visitor shuffle, so the family
    recomputes cheaply at any scale; a sketch of few visitors stays
    small. ``precision`` is the base-2 logarithm of its largest number of buckets
    (14 keeps the error well under 5%)."""
    attributed = attributed_sessions(inputs, cfg)
    tagged = P.tag(attributed, F.col("session_date"), F.col("session_date"), [traffic_current_span(cfg)], cfg.leap_day)
    return tagged.groupBy("calendar_date", *TRAFFIC_DIMS).agg(
        F.count(SID).alias("sessions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("fullvisitorid", precision)).alias("visitors_approx"),
    )


def approx_monthly_visitors(inputs: Inputs, cfg: ReportConfig = ReportConfig(), rsd: float = 0.0039) -> DataFrame:
    """Estimated distinct visitors per (month, channel) over the traffic window: a
    figure the daily report cannot add up to, since visitors repeat across days."""
    attributed = attributed_sessions(inputs, cfg).where(F.col("session_date") >= F.lit(cfg.current_start))
    return attributed.groupBy(F.trunc("session_date", "month").alias("month"), "channel").agg(
        F.approx_count_distinct("fullvisitorid", rsd).alias("visitors_approx")
    )

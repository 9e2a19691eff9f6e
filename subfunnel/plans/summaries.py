"""Roll-ups of the merged report and report guards.

All take the merged report as a DataFrame, so a caller that already computed (or
published) the report reuses it. Each is one aggregation over report rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subfunnel import schema as sc
from subfunnel.config import MERGED, STACKED, Profile

# The additive headline measures; visitors are left out because they do not add up.
HEADLINE = ["sessions", "signups", "total_subs", "total_subs_payment", "terminations"]


def _is_current() -> Column:
    return F.col("period") == F.lit(MERGED.current_label)


def _period_value(m: str) -> Column:
    """The measure matching the row's period: ``m`` on current rows, ``m_ly`` on prior
    rows; NULL read as 0."""
    return F.when(_is_current(), F.coalesce(F.col(m), F.lit(0))).otherwise(F.coalesce(F.col(m + "_ly"), F.lit(0)))


def _side_by_side(report: DataFrame, keys: list[str]) -> DataFrame:
    cur = [F.sum(F.when(_is_current(), F.coalesce(F.col(m), F.lit(0))).otherwise(0)).cast("long").alias(m)
           for m in HEADLINE]
    pri = [F.sum(F.when(~_is_current(), F.coalesce(F.col(m + "_ly"), F.lit(0))).otherwise(0)).cast("long").alias(m + "_ly")
           for m in HEADLINE]
    return report.groupBy(*keys).agg(*cur, *pri)


def yoy_daily_comparison(report: DataFrame) -> DataFrame:
    """Per calendar day: this year's headline totals beside last year's, aligned."""
    return _side_by_side(report, ["calendar_date"])


def year_to_date_comparison(report: DataFrame, as_of: dt.date) -> DataFrame:
    """Per channel: headline totals from 1 January of ``as_of``'s year through
    yesterday, this year against last year on the same calendar range."""
    lo, hi = dt.date(as_of.year, 1, 1), as_of - dt.timedelta(days=1)
    rows = report.where((F.col("calendar_date") >= F.lit(lo)) & (F.col("calendar_date") <= F.lit(hi)))
    return _side_by_side(rows, ["channel"])


def funnel_totals_by_channel(report: DataFrame) -> DataFrame:
    """Per (period, channel): headline totals over the whole window, each period's own
    measures under the base names."""
    return report.groupBy("period", "channel").agg(
        *[F.sum(_period_value(m)).cast("long").alias(m) for m in HEADLINE]
    )


def monthly_funnel_summary(report: DataFrame) -> DataFrame:
    """Per (period, month, channel, country): headline totals."""
    month = F.trunc("calendar_date", "month").alias("month")
    return report.groupBy("period", month, "channel", "geonetwork_country").agg(
        *[F.sum(_period_value(m)).cast("long").alias(m) for m in HEADLINE]
    )


# The funnel's steps in order; each step's ratio is to the step before it.
FUNNEL_STEPS = [("sessions", None), ("signups", "signup_rate"), ("total_subs", "start_rate"),
                ("total_subs_payment", "payment_rate")]


def channel_funnel_conversion(report: DataFrame) -> DataFrame:
    """Per (month, channel) of the current period: sessions, signups, subscription
    starts and first paid subscriptions, and each step's ratio to the step before it
    (NULL when the step before has none). The steps count different populations on the
    same days, so a ratio compares volumes rather than following individual visitors."""
    month = F.trunc("calendar_date", "month").alias("month")
    names = [m for m, _ in FUNNEL_STEPS]
    sums = report.where(_is_current()).groupBy(month, "channel").agg(
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).cast("long").alias(m) for m in names]
    )
    ratios = [
        F.when(F.col(prev) > 0, F.col(m).cast("double") / F.col(prev)).alias(rate)
        for (prev, _), (m, rate) in zip(FUNNEL_STEPS, FUNNEL_STEPS[1:])
    ]
    return sums.select("month", "channel", *names, *ratios)


def top_channel_details(daily_traffic: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` campaign details with the most sessions over the traffic window."""
    sums = daily_traffic.where(F.col("channel_detail").isNotNull()).groupBy("channel_detail").agg(
        F.sum("sessions").cast("long").alias("sessions")
    )
    order = [F.desc("sessions"), F.asc("channel_detail")]
    return sums.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "channel_detail", "sessions"
    )


def _triples() -> list[tuple[str, str, str]]:
    out = []
    for suffix in ("", "_ly", "_payment", "_payment_ly"):
        for annual in ("", "_annual"):
            out.append(tuple(f"{p}_subs{annual}{suffix}" for p in ("first", "return", "total")))
    return out


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def _any_nonzero(cols: list[str]) -> Column:
    return F.greatest(*[F.coalesce(F.col(c) != 0, F.lit(False)) for c in cols])


def report_consistency_check(report: DataFrame) -> DataFrame:
    """One row per report row and broken rule; empty for a correct report.

    Rules: ``key_repeat`` (the key occurs more than once), ``parts_over_total`` (first
    plus returning above total), ``annual_over_parent`` (an annual count above its
    parent), ``period_mix`` (a measure of the other period is nonzero). NULL reads
    as 0.
    """
    over = [(_zero(f) + _zero(r)) > _zero(t) for f, r, t in _triples()]
    annual = [
        _zero(f"{p}_subs_annual{s}") > _zero(f"{p}_subs{s}")
        for p in ("first", "return", "total") for s in ("", "_ly", "_payment", "_payment_ly")
    ]
    ly_cols = [m for m in sc.MERGED_MEASURES if m.endswith("_ly")]
    base_cols = [m for m in sc.MERGED_MEASURES if not m.endswith("_ly")]
    mix = F.when(_is_current(), _any_nonzero(ly_cols)).otherwise(_any_nonzero(base_cols))
    counted = report.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*sc.REPORT_KEYS)))
    rules = F.array(
        F.when(F.col("_copies") > 1, F.lit("key_repeat")),
        F.when(F.greatest(*over), F.lit("parts_over_total")),
        F.when(F.greatest(*annual), F.lit("annual_over_parent")),
        F.when(mix, F.lit("period_mix")),
    )
    exploded = counted.select(*sc.REPORT_KEYS, F.explode(rules).alias("rule"))
    return exploded.where(F.col("rule").isNotNull())


def report_restatement_diff(earlier: DataFrame, later: DataFrame, earlier_as_of: dt.date) -> DataFrame:
    """Keys reported by an earlier run (as of ``earlier_as_of``) whose headline values
    a later run restates, with both values; NULL and a missing row read as 0."""
    cutoff = earlier_as_of - dt.timedelta(days=1)

    def side(df: DataFrame, tag: str) -> DataFrame:
        rows = df.where(F.col("calendar_date") < F.lit(cutoff))
        return rows.select(
            *[F.col(k).alias(f"{k}_{tag}") for k in sc.REPORT_KEYS],
            *[_period_value(m).cast("long").alias(f"{m}_{tag}") for m in HEADLINE],
        )

    a, b = side(earlier, "t1"), side(later, "t2")
    # Keys are matched NULL-safely: NULL dimensions are real report keys.
    cond = [F.col(f"{k}_t1").eqNullSafe(F.col(f"{k}_t2")) for k in sc.REPORT_KEYS]
    joined = a.join(b, cond, "full_outer").select(
        *[F.coalesce(F.col(f"{k}_t1"), F.col(f"{k}_t2")).alias(k) for k in sc.REPORT_KEYS],
        *[F.coalesce(F.col(f"{m}_{t}"), F.lit(0)).alias(f"{m}_{t}") for m in HEADLINE for t in ("t1", "t2")],
    )
    changed = F.greatest(*[F.col(f"{m}_t1") != F.col(f"{m}_t2") for m in HEADLINE])
    return joined.where(changed)


# Measures both report forms carry, under their current-period names.
SHARED_MEASURES = ["sessions", "visitors", "signups", *sc.subs_names(), *sc.subs_names("_payment"), "terminations"]


def _day_totals(report: DataFrame, profile: Profile, lo: dt.date, hi: dt.date) -> DataFrame:
    """(period, calendar_date, measure, value): each shared measure summed over all
    dimensions per day in [lo, hi), ``period`` as ``current`` or ``prior``."""
    cur = F.col("period") == F.lit(profile.current_label)
    kind = F.when(cur, F.lit("current")).when(F.col("period") == F.lit(profile.prior_label), F.lit("prior"))
    rows = report.where((F.col("calendar_date") >= F.lit(lo)) & (F.col("calendar_date") < F.lit(hi)))
    sums = [
        F.sum(F.when(cur, F.coalesce(F.col(m), F.lit(0))).otherwise(F.coalesce(F.col(m + "_ly"), F.lit(0))))
        .cast("long").alias(m)
        for m in SHARED_MEASURES
    ]
    totals = rows.where(kind.isNotNull()).groupBy(kind.alias("period"), "calendar_date").agg(*sums)
    return totals.unpivot(["period", "calendar_date"], SHARED_MEASURES, "measure", "value")


def report_form_reconciliation(merged: DataFrame, stacked: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Per (period, day, measure) in [lo, hi): the merged report's total over all
    dimensions beside the stacked report's, where they differ.

    The two forms count differently (rows against distinct keys, shifted before or
    after grouping, other windows and de-duplication), so this shows readers of both
    on which days and measures they part, and by how much. A missing day reads as 0.
    """
    m = _day_totals(merged, MERGED, lo, hi).withColumnRenamed("value", "merged")
    s = _day_totals(stacked, STACKED, lo, hi).withColumnRenamed("value", "stacked")
    joined = m.join(s, ["period", "calendar_date", "measure"], "full_outer")
    a, b = F.coalesce(F.col("merged"), F.lit(0)), F.coalesce(F.col("stacked"), F.lit(0))
    return joined.select(
        "period", "calendar_date", "measure", a.alias("merged"), b.alias("stacked"), (b - a).alias("difference")
    ).where(F.col("difference") != 0)

"""Report periods: which rows a family counts and on which day.

A family is counted once for all the periods it reports. Each input row is tagged with
every period whose window holds its filter date, and carries that period's calendar
date (the bucket date, moved forward a year for prior-year periods). One aggregation
over the tagged rows then yields every period, instead of one scan and one shuffle per
period.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subfunnel.config import MERGED, Profile, ReportConfig
from subfunnel.functions.dates import add_years

__all__ = ["Span", "add_years", "current_span", "envelope", "prior_span", "shift_forward", "tag"]


@dataclass(frozen=True)
class Span:
    """One period of one family: its label, the window of the filter date and how many
    years its calendar date moves forward."""

    label: str
    lo: dt.date | None
    hi: dt.date | None
    hi_inclusive: bool = False
    shift_years: int = 0


def current_span(cfg: ReportConfig, profile: Profile = MERGED) -> Span:
    """[Y-history, T): the current window of the merged report."""
    return Span(profile.current_label, cfg.current_start, cfg.as_of)


def prior_span(cfg: ReportConfig, profile: Profile = MERGED, inclusive: bool = True) -> Span:
    """[Y-prior, T - lag] moved one year forward; terminations exclude the end."""
    return Span(profile.prior_label, cfg.prior_start, cfg.prior_cutoff, inclusive, 1)


def _holds(day: Column, span: Span) -> Column:
    cond = F.lit(True)
    if span.lo is not None:
        cond = cond & (day >= F.lit(span.lo))
    if span.hi is not None:
        cond = cond & ((day <= F.lit(span.hi)) if span.hi_inclusive else (day < F.lit(span.hi)))
    return cond


def envelope(day: Column, spans: list[Span]) -> Column:
    """A condition every tagged row meets: the union of the spans' bounds. Applied
    before tagging so the bound can reach the scan."""
    return reduce(lambda a, b: a | b, [_holds(day, s) for s in spans])


def tag(
    df: DataFrame, filter_day: Column, bucket_day: Column, spans: list[Span], leap_day: str = "feb28"
) -> DataFrame:
    """Rows of ``df`` with ``period`` and ``calendar_date``, once per span whose window
    holds ``filter_day``. Rows in no window are dropped."""
    df = df.where(envelope(filter_day, spans))
    if len(spans) == 1:
        s = spans[0]
        return df.where(_holds(filter_day, s)).select(
            "*", F.lit(s.label).alias("period"), _moved(bucket_day, s, leap_day).alias("calendar_date")
        )
    tags = F.array(*[
        F.when(
            _holds(filter_day, s),
            F.struct(F.lit(s.label).alias("period"), _moved(bucket_day, s, leap_day).alias("calendar_date")),
        )
        for s in spans
    ])
    # Explode every slot and drop the empty ones afterwards: this stays in generated
    # code, where filtering the array with a lambda would be interpreted per row.
    exploded = df.select("*", F.explode(tags).alias("_span")).where(F.col("_span").isNotNull())
    return exploded.select(
        *[F.col(c) for c in df.columns], F.col("_span.period"), F.col("_span.calendar_date")
    )


def _moved(day: Column, span: Span, leap_day: str) -> Column:
    return add_years(day, span.shift_years, leap_day) if span.shift_years else day


def shift_forward(daily: DataFrame, measures: list[str], leap_day: str = "feb28") -> DataFrame:
    """An already aggregated family moved one year forward, measures renamed ``_ly``.

    No filter and no regrouping: two source days landing on one day stay two rows.
    """
    moved = daily.withColumn("calendar_date", add_years(F.col("calendar_date"), 1, leap_day))
    return moved.withColumnsRenamed({m: m + "_ly" for m in measures})

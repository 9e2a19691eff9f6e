"""Subscription families: starts, first payments and terminations per day and the
seven report dimensions, for any set of report periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subfunnel.config import MERGED, STACKED, Profile, ReportConfig
from subfunnel.functions import periods as P
from subfunnel.operators import enrich
from subfunnel.schema import DIMENSIONS, subs_names
from subfunnel.sources.tables import Inputs

KEYS = ["period", "calendar_date", *DIMENSIONS]
PER_RECORD, OTHER = "braintree", "other"


def _conditions(cfg: ReportConfig) -> list[Column]:
    """Row conditions of the six subscription counts: first, returning, total, and the
    same three for annual plans. ``_`` in the annual pattern is a wildcard, so
    ``semiannual`` matches and ``annual`` does not."""
    first = F.col("is_first_subscription")
    ret = ~F.col("is_first_subscription")
    annual = F.col("initial_plan").like(cfg.annual_pattern)
    return [first, ret, F.lit(True), first & annual, ret & annual, annual]


def subscription_counts(tagged: DataFrame, names: list[str], cfg: ReportConfig) -> DataFrame:
    """Record counts per key. A count that matches no row is NULL, as a conditional
    sum is; a NULL first-subscription flag counts only in the totals."""
    aggs = []
    for name, cond in zip(names, _conditions(cfg)):
        agg = F.count(F.lit(1)) if name.startswith("total_subs") and "annual" not in name else F.sum(F.when(cond, 1))
        aggs.append(agg.cast("long").alias(name))
    return tagged.groupBy(*KEYS).agg(*aggs)


def distinct_subscription_counts(tagged: DataFrame, names: list[str], cfg: ReportConfig) -> DataFrame:
    """Distinct subscription keys per key, 0 when none match.

    Counted in two aggregations, per (key, subscription) and then per key, which stays
    exact without expanding every row once per distinct count."""
    sub = enrich.SUB_KEY
    flags = tagged.groupBy(*KEYS, sub).agg(
        *[F.max(F.when(c, 1)).alias(n) for n, c in zip(names, _conditions(cfg))]
    )
    return flags.groupBy(*KEYS).agg(
        *[F.coalesce(F.sum(F.when(F.col(sub).isNotNull(), F.col(n))), F.lit(0)).cast("long").alias(n)
          for n in names]
    )


def starts(enriched: DataFrame, spans: list[P.Span], cfg: ReportConfig, distinct: bool = False) -> DataFrame:
    """Starts of non-plan-change records per (period, start day, dimensions).
    A NULL plan-change flag is not a start."""
    rows = enriched.where(F.col("plan_change") == F.lit(False))
    tagged = P.tag(rows, F.col("start_date"), F.col("start_date"), spans, cfg.leap_day)
    count = distinct_subscription_counts if distinct else subscription_counts
    return count(tagged, subs_names(), cfg)


def payments(
    enriched: DataFrame, spans: list[P.Span], cfg: ReportConfig, by: str = "start_date",
    distinct: bool = False,
) -> DataFrame:
    """First non-trivial payments of non-plan-change records per (period, payment day,
    dimensions), with the window applied to ``by``.

    With ``by="start_date"`` (the merged form) a cohort of starts is counted by its
    payment day, so records that never paid fall under a NULL day and payments on or
    after ``as_of`` count; with ``by="non_trivial_payment_date"`` the window applies to
    the payment itself."""
    rows = enriched.where(F.col("plan_change") == F.lit(False))
    tagged = P.tag(rows, F.col(by), F.col("non_trivial_payment_date"), spans, cfg.leap_day)
    count = distinct_subscription_counts if distinct else subscription_counts
    return count(tagged, subs_names("_payment"), cfg)


def terminations(enriched: DataFrame, spans: list[P.Span], cfg: ReportConfig, latest_col: str) -> DataFrame:
    """Terminations per (platform group, period, termination day, dimensions).

    Records of the per-record platform count each; records of any other (non-NULL)
    platform count only when ``latest_col`` marks them as their contract's latest.
    Plan changes are included. The groups stay separate rows."""
    platform = F.col("subscription_platform")
    group = (
        F.when(platform == F.lit(cfg.per_record_platform), F.lit(PER_RECORD))
        .when(platform.isNotNull() & F.col(latest_col).eqNullSafe(True), F.lit(OTHER))
    )
    rows = enriched.withColumn("platform_group", group).where(F.col("platform_group").isNotNull())
    tagged = P.tag(rows, F.col("termination_date"), F.col("termination_date"), spans, cfg.leap_day)
    return tagged.groupBy("platform_group", *KEYS).agg(F.count(F.lit(1)).alias("terminations"))


# Merged-form families.

def _current(cfg: ReportConfig) -> list[P.Span]:
    return [P.current_span(cfg)]


def _prior(cfg: ReportConfig, inclusive: bool = True) -> list[P.Span]:
    return [P.prior_span(cfg, inclusive=inclusive)]


def _rename_ly(df: DataFrame, names: list[str]) -> DataFrame:
    return df.withColumnsRenamed({n: n + "_ly" for n in names})


def daily_starts(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """New, returning and total starts and their annual subsets per start day."""
    return starts(enrich.enrich_subscriptions(inputs, cfg, ranked=False), _current(cfg), cfg).drop("period")


def prior_year_starts(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    out = starts(enrich.enrich_subscriptions(inputs, cfg, ranked=False), _prior(cfg), cfg).drop("period")
    return _rename_ly(out, subs_names())


def daily_payments_by_cohort(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """First non-trivial payments per payment day of the records that started in the
    current window."""
    return payments(enrich.enrich_subscriptions(inputs, cfg, ranked=False), _current(cfg), cfg).drop("period")


def prior_year_payments(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    out = payments(enrich.enrich_subscriptions(inputs, cfg, ranked=False), _prior(cfg), cfg).drop("period")
    return _rename_ly(out, subs_names("_payment"))


def _terminations_merged(inputs: Inputs, cfg: ReportConfig, spans: list[P.Span], ranked: bool = True) -> DataFrame:
    return terminations(enrich.enrich_subscriptions(inputs, cfg, ranked=ranked), spans, cfg, "is_latest_in_contract")


def terminations_per_record(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    out = _terminations_merged(inputs, cfg, _current(cfg), ranked=False)
    return out.where(F.col("platform_group") == PER_RECORD).drop("platform_group", "period")


def terminations_per_contract(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    out = _terminations_merged(inputs, cfg, _current(cfg))
    return out.where(F.col("platform_group") == OTHER).drop("platform_group", "period")


def daily_terminations(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    return _terminations_merged(inputs, cfg, _current(cfg)).drop("period")


def prior_year_terminations(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    out = _terminations_merged(inputs, cfg, _prior(cfg, inclusive=False)).drop("period")
    return out.withColumnRenamed("terminations", "terminations_ly")


# Stacked-form families.

def _with_channels(prepared: DataFrame, inputs: Inputs, cfg: ReportConfig, how: str) -> DataFrame:
    channels = inputs.channel_dim
    return prepared.join(channels, "dim_channel_key", how)


def stacked_anchor_spans(inputs: Inputs, cfg: ReportConfig, years: int, include_upper: bool):
    """Window bounded by the latest start date M: from 1 January ``years`` from M's year
    (negative is back), up to M when ``include_upper``. The bounds are scalar subqueries
    over the data, so they are Column expressions rather than Python dates."""
    anchor = enrich.subscription_anchor_date(inputs).scalar()
    lo = F.make_date(F.year(anchor) + F.lit(years), F.lit(1), F.lit(1))
    return lo, (anchor if include_upper else None)


def _anchored(df: DataFrame, day: str, lo: Column, hi: Column | None, bucket: str) -> DataFrame:
    cond = F.col(day) >= lo
    if hi is not None:
        cond = cond & (F.col(day) < hi)
    return df.where(cond).select("*", F.lit(STACKED.current_label).alias("period"), F.col(bucket).alias("calendar_date"))


def starts_distinct_family(prepared: DataFrame, inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """Stacked-form starts of ``prepared`` records (see
    :func:`enrich.enrich_subscriptions_stacked`) with period ``C``."""
    rows = _with_channels(prepared, inputs, cfg, "left").where(F.col("plan_change") == F.lit(False))
    lo, _ = stacked_anchor_spans(inputs, cfg, cfg.starts_year_offset, False)
    return distinct_subscription_counts(_anchored(rows, "start_date", lo, None, "start_date"), subs_names(), cfg)


def payments_distinct_family(prepared: DataFrame, inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """Stacked-form first payments of ``prepared`` records with period ``C``."""
    rows = _with_channels(prepared, inputs, cfg, "left").where(F.col("plan_change") == F.lit(False))
    lo, hi = stacked_anchor_spans(inputs, cfg, -cfg.stacked_years, True)
    day = "non_trivial_payment_date"
    return distinct_subscription_counts(_anchored(rows, day, lo, hi, day), subs_names("_payment"), cfg)


def terminations_stacked_family(prepared: DataFrame, inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """Stacked-form terminations of ``prepared`` records (which must carry
    ``is_contract_latest``) with period ``C``; records with an unknown channel are
    dropped after ranking."""
    rows = _with_channels(prepared, inputs, cfg, "inner")
    span = P.Span(STACKED.current_label, cfg.stacked_start, cfg.as_of)
    return terminations(rows, [span], cfg, "is_contract_latest")


def daily_starts_distinct(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Stacked-form starts per day: distinct subscription keys, records starting from
    1 January ``starts_year_offset`` years from the latest start date (all records are
    already before it)."""
    prepared = enrich.enrich_subscriptions_stacked(inputs, cfg, rank="none")
    return starts_distinct_family(prepared, inputs, cfg).drop("period")


def daily_payments_distinct(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Stacked-form first non-trivial payments per payment day: distinct subscription
    keys, payments from 1 January two years before the latest start date up to it."""
    prepared = enrich.enrich_subscriptions_stacked(inputs, cfg, rank="none")
    return payments_distinct_family(prepared, inputs, cfg).drop("period")


def daily_terminations_stacked(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Stacked-form terminations per day over two calendar years up to yesterday.

    Contracts are ranked after preparation, with all NULL contract ids as one group."""
    prepared = enrich.enrich_subscriptions_stacked(inputs, cfg, rank="latest")
    return terminations_stacked_family(prepared, inputs, cfg).drop("period")


def _shift(df: DataFrame, names: list[str], cfg: ReportConfig) -> DataFrame:
    return P.shift_forward(df, names, cfg.leap_day)


def shift_prior_starts(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    return _shift(daily_starts_distinct(inputs, cfg), subs_names(), cfg)


def shift_prior_payments(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    return _shift(daily_payments_distinct(inputs, cfg), subs_names("_payment"), cfg)


def shift_prior_terminations(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    out = _shift(daily_terminations_stacked(inputs, cfg), ["terminations"], cfg)
    cols = ["calendar_date", "platform_group", *DIMENSIONS, "terminations_ly"]
    return out.select(*cols)



# All merged-form subscription families in one pass.

STARTS, PAYMENTS, TERMINATIONS = "starts", "payments", "terminations"


def subscription_families(enriched: DataFrame, cfg: ReportConfig, profile: Profile = MERGED) -> DataFrame:
    """Starts, first payments and terminations of both periods in one aggregation.

    Every enriched record is tagged once per (family, period) it counts in, with that
    family's calendar date, and one ``groupBy`` over (family, period, day, dimensions)
    computes every family: the six conditional counts ``c1``..``c6`` (starts and
    payments) and the terminations of the two platform groups, ``term_per_record`` and
    ``term_other``, kept apart. The records are read, enriched and shuffled once
    instead of once per family.
    """
    current = P.current_span(cfg, profile)
    prior = P.prior_span(cfg, profile)
    prior_excl = P.prior_span(cfg, profile, inclusive=False)
    platform = F.col("subscription_platform")
    group = (
        F.when(platform == F.lit(cfg.per_record_platform), F.lit(PER_RECORD))
        .when(platform.isNotNull() & F.col("is_latest_in_contract").eqNullSafe(True), F.lit(OTHER))
    )
    # Dates every tagged record has somewhere in a window. It names only the record's
    # own columns, so Catalyst pushes it below the lookups to the scan; the contract
    # flag is still decided over all records.
    dated = P.envelope(F.col("start_date"), [current, prior]) | P.envelope(F.col("termination_date"), [current, prior_excl])
    rows = enriched.where(dated).withColumn("platform_group", group)
    not_change = F.col("plan_change") == F.lit(False)
    start, pay, term = F.col("start_date"), F.col("non_trivial_payment_date"), F.col("termination_date")
    plan = [
        (STARTS, current, start, start, not_change),
        (STARTS, prior, start, start, not_change),
        (PAYMENTS, current, start, pay, not_change),
        (PAYMENTS, prior, start, pay, not_change),
        (TERMINATIONS, current, term, term, F.col("platform_group").isNotNull()),
        (TERMINATIONS, prior_excl, term, term, F.col("platform_group").isNotNull()),
    ]
    pre = F.lit(False)
    tags = []
    for family, span, filter_day, bucket_day, cond in plan:
        holds = cond & P.envelope(filter_day, [span])
        pre = pre | holds
        moved = P.add_years(bucket_day, span.shift_years, cfg.leap_day) if span.shift_years else bucket_day
        tags.append(F.when(holds, F.struct(
            F.lit(family).alias("family"), F.lit(span.label).alias("period"), moved.alias("calendar_date")
        )))
    tagged = (
        rows.where(pre).select("*", F.explode(F.array(*tags)).alias("_tag"))
        .where(F.col("_tag").isNotNull())
        .select("*", "_tag.family", "_tag.period", "_tag.calendar_date").drop("_tag")
    )
    conds = _conditions(cfg)
    measures = [
        (F.count(F.lit(1)) if i == 2 else F.sum(F.when(c, 1))).cast("long").alias(f"c{i + 1}")
        for i, c in enumerate(conds)
    ]
    return tagged.groupBy("family", *KEYS).agg(
        *measures,
        F.sum(F.when(F.col("platform_group") == PER_RECORD, 1)).cast("long").alias("term_per_record"),
        F.sum(F.when(F.col("platform_group") == OTHER, 1)).cast("long").alias("term_other"),
    )

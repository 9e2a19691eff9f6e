"""Runnable jobs: one function per published query.

Each takes a ``SparkSession`` and the folder holding the eight input tables as
``<table>.parquet``, validates the inputs and returns the query's DataFrame. The
report date defaults to 2022-06-15 here so that runs over a fixed extract are
reproducible; pass ``cfg=ReportConfig(as_of=...)`` for another date, or use
:func:`funnel_report_refresh`, which reads today's business date.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from subfunnel import schema as sc
from subfunnel.config import ReportConfig
from subfunnel.operators import diagnostics, enrich, subscriptions as subs, traffic as tr
from subfunnel.plans import active, attribution, cohorts, history, identity, models, reconciliation, report, revenue, summaries, visitors
from subfunnel.sources import validation
from subfunnel.sources.storage import fresh_path
from subfunnel.streaming import streams
from subfunnel.sources.tables import load_inputs, name_inputs, read_table, table_path

DEFAULT = ReportConfig()


def _inputs(spark: SparkSession, base: str):
    return load_inputs(spark, base)


# Building blocks.

def classify_coupons(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return enrich.classify_coupons(_inputs(spark, base).coupon_dim)


def first_coupon(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return enrich.first_coupon(_inputs(spark, base), cfg)


def couponed_invoice_sequence(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return enrich.couponed_invoice_sequence(_inputs(spark, base), cfg)


def acquisition_offer(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return enrich.acquisition_offer(_inputs(spark, base), cfg)


def paying_status(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return enrich.paying_status(_inputs(spark, base).subscription_dim)


def contract_record_sequence(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return enrich.contract_record_sequence(_inputs(spark, base))


def latest_contract_record(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return enrich.latest_contract_record(_inputs(spark, base))


def subscription_anchor_date(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return enrich.subscription_anchor_date(_inputs(spark, base))


def enriched_subscriptions(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return enrich.enrich_subscriptions(_inputs(spark, base), cfg)


def enriched_subscriptions_stacked(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return enrich.enrich_subscriptions_stacked(_inputs(spark, base), cfg, rank="full")


def attributed_sessions(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return tr.attributed_sessions(_inputs(spark, base), cfg)


# Families.

def daily_traffic(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return tr.daily_traffic(_inputs(spark, base), cfg)


def daily_traffic_distinct(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return tr.daily_traffic_distinct(_inputs(spark, base), cfg)


def daily_signups(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return tr.daily_signups(_inputs(spark, base), cfg)


def daily_signups_total(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return tr.daily_signups_total(_inputs(spark, base), cfg)


def daily_starts(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return subs.daily_starts(_inputs(spark, base), cfg)


def daily_starts_distinct(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return subs.daily_starts_distinct(_inputs(spark, base), cfg)


def daily_payments_by_cohort(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return subs.daily_payments_by_cohort(_inputs(spark, base), cfg)


def daily_payments_distinct(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return subs.daily_payments_distinct(_inputs(spark, base), cfg)


def terminations_per_record(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return subs.terminations_per_record(_inputs(spark, base), cfg)


def terminations_per_contract(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return subs.terminations_per_contract(_inputs(spark, base), cfg)


def daily_terminations(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return subs.daily_terminations(_inputs(spark, base), cfg)


def daily_terminations_stacked(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return subs.daily_terminations_stacked(_inputs(spark, base), cfg)


def prior_year_traffic(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return tr.prior_year_traffic(_inputs(spark, base), cfg)


def prior_year_signups(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return tr.prior_year_signups(_inputs(spark, base), cfg)


def prior_year_starts(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return subs.prior_year_starts(_inputs(spark, base), cfg)


def prior_year_payments(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return subs.prior_year_payments(_inputs(spark, base), cfg)


def prior_year_terminations(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return subs.prior_year_terminations(_inputs(spark, base), cfg)


def shift_prior_traffic(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return tr.shift_prior_traffic(_inputs(spark, base), cfg)


def shift_prior_signups(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return tr.shift_prior_signups(_inputs(spark, base), cfg)


def shift_prior_starts(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return subs.shift_prior_starts(_inputs(spark, base), cfg)


def shift_prior_payments(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return subs.shift_prior_payments(_inputs(spark, base), cfg)


def shift_prior_terminations(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return subs.shift_prior_terminations(_inputs(spark, base), cfg)


# Reports.

def _merged(spark: SparkSession, base: str, cfg: ReportConfig) -> DataFrame:
    """The merged report for further use, without publishing it."""
    return report.funnel_report_merged(_inputs(spark, base), cfg)


def funnel_report_merged(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The merged report, stored and published as the view ``funnel_report_merged``."""
    return report.publish(_merged(spark, base, cfg), "funnel_report_merged")


def funnel_report_true_counts(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return report.funnel_report_true_counts(_inputs(spark, base), cfg)


def funnel_report_stacked(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return report.funnel_report_stacked(_inputs(spark, base), cfg)


def funnel_report_refresh(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return report.funnel_report_refresh(spark, base, cfg)


# Input diagnostics.

def dimension_orphans(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return diagnostics.dimension_orphans(_inputs(spark, base))


def attribution_multiplicity(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return diagnostics.attribution_multiplicity(_inputs(spark, base))


def signup_session_coverage(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return diagnostics.signup_session_coverage(_inputs(spark, base))


def session_date_key_mismatch(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return diagnostics.session_date_key_mismatch(_inputs(spark, base))


def top_visitors(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return diagnostics.top_visitors(_inputs(spark, base))


def validate_inputs(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return validation.validate_stored_inputs(spark, base)


# Report roll-ups and guards.

def yoy_daily_comparison(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return summaries.yoy_daily_comparison(_merged(spark, base, cfg))


def year_to_date_comparison(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return summaries.year_to_date_comparison(_merged(spark, base, cfg), cfg.as_of)


def funnel_totals_by_channel(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return summaries.funnel_totals_by_channel(_merged(spark, base, cfg))


def monthly_funnel_summary(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return summaries.monthly_funnel_summary(_merged(spark, base, cfg))


def report_form_reconciliation(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Days both forms cover: from the stacked window's start to yesterday."""
    return summaries.report_form_reconciliation(
        _merged(spark, base, cfg), funnel_report_stacked(spark, base, cfg), cfg.stacked_start, cfg.as_of
    )


def channel_funnel_conversion(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return summaries.channel_funnel_conversion(_merged(spark, base, cfg))


def top_channel_details(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return summaries.top_channel_details(daily_traffic(spark, base, cfg))


def report_consistency_check(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return summaries.report_consistency_check(_merged(spark, base, cfg))


def report_restatement_diff(
    spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT, earlier_as_of: dt.date | None = None
) -> DataFrame:
    """The report as of ``cfg.as_of`` against a run a week earlier (or ``earlier_as_of``),
    each over the subscription records as exported by its day."""
    earlier = cfg.replace(as_of=earlier_as_of or cfg.as_of - dt.timedelta(days=7))
    inputs, changes = _inputs(spark, base), read_table(spark, base, sc.SUBSCRIPTION_CHANGES)

    def run(at: ReportConfig) -> DataFrame:
        known = history.records_known_on(changes, at.as_of)
        return report.funnel_report_merged(dataclasses.replace(inputs, subscription_dim=known), at)

    return summaries.report_restatement_diff(run(earlier), run(cfg), earlier.as_of)


def subscription_record_history(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return history.subscription_record_history(read_table(spark, base, sc.SUBSCRIPTION_CHANGES))


def published_catalog_report(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Names the tables in ``base`` in the catalog database ``funnel_source``, then
    publishes the report over them as the view ``funnel_report_catalog``."""
    name_inputs(spark, base, "funnel_source")
    return report.published_catalog_report(spark, "funnel_source", "funnel_report_catalog", cfg)


def active_subscriptions_daily(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return active.active_subscriptions_daily(_inputs(spark, base), cfg)


def signup_touch_attribution(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return attribution.signup_touch_attribution(_inputs(spark, base), cfg)


def channel_lifetime_revenue(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return revenue.channel_lifetime_revenue(_inputs(spark, base), cfg)


def payment_reconciliation(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return reconciliation.payment_reconciliation(_inputs(spark, base))


# Cohorts and conversion.

def termination_cohorts(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return cohorts.termination_cohorts(_inputs(spark, base), cfg)


def trial_conversion_by_month(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return cohorts.trial_conversion_by_month(_inputs(spark, base), cfg)


def contract_history(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return cohorts.contract_history(_inputs(spark, base))


def contract_plan_changes(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return cohorts.contract_plan_changes(_inputs(spark, base))


def coupon_type_mix(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return cohorts.coupon_type_mix(daily_starts(spark, base, cfg))


def signup_to_subscription_conversion(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return cohorts.signup_to_subscription_conversion(_inputs(spark, base))


def coupon_redemptions_daily(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return cohorts.coupon_redemptions_daily(_inputs(spark, base), cfg)


def payment_delay_quantiles(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return cohorts.payment_delay_quantiles(_inputs(spark, base), cfg)


# Approximate, graph and model queries.

def approx_daily_visitors(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return tr.approx_daily_visitors(_inputs(spark, base), cfg)


def approx_monthly_visitors(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return tr.approx_monthly_visitors(_inputs(spark, base), cfg)


def rolling_visitors(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    store = fresh_path(spark, "visitor-summaries")
    visitors.add_sessions(tr.attributed_sessions(_inputs(spark, base), cfg), store, cfg.as_of.isoformat())
    return visitors.rolling_visitors(spark, store, cfg)


def visitor_identity_clusters(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return identity.visitor_identity_clusters(_inputs(spark, base))


def churn_risk_scores(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return models.churn_risk_scores(_inputs(spark, base), cfg)


def signup_propensity(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return models.signup_propensity(_inputs(spark, base), cfg)


# Streaming jobs over the export folder. Each resumes from its checkpoint under the
# shared checkpoint folder, so rerunning it reads only files not yet processed.

def ingest_web_sessions(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return streams.ingest_web_sessions(spark, table_path(base, sc.WEB_SESSIONS))


def streaming_daily_traffic(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    inputs = _inputs(spark, base)
    return streams.streaming_daily_traffic(
        spark, table_path(base, sc.WEB_SESSIONS), inputs.session_channel, cfg)


def streaming_daily_signups(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return streams.streaming_daily_signups(
        spark, table_path(base, sc.USER_SIGNUPS), _inputs(spark, base), cfg)


def streaming_first_coupon(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return streams.streaming_first_coupon(
        spark, table_path(base, sc.SUBSCRIPTION_TRANSACTIONS), _inputs(spark, base), cfg
    )


def streaming_current_subscriptions(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return streams.streaming_current_subscriptions(spark, table_path(base, sc.SUBSCRIPTION_CHANGES))

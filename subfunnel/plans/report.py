"""The funnel report in its two forms, and its publication.

``merged`` (the published form): ten families (five measures, each for the current
year and for last year moved onto this year's calendar) are padded to one schema,
stacked, de-duplicated and summed into one row per key, stamped with ``last_date``.

``stacked`` (the development form): five current families and their copies shifted a
year after grouping, stacked without de-duplication or summing.

Each family is aggregated once for both its periods (see
:mod:`subfunnel.functions.periods`), and the families meet only as aggregated rows, so
the only shuffles of raw data are the session-attribution join and the per-family
aggregations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel import schema as sc
from subfunnel.config import MERGED, STACKED, Profile, ReportConfig
from subfunnel.functions import periods as P
from subfunnel.functions.dates import add_years, business_date
from subfunnel.operators import enrich, subscriptions as subs, traffic as tr
from subfunnel.operators.ranking import union_all
from subfunnel.sources.tables import Inputs, load_catalog_inputs, load_inputs


def pad(
    family: DataFrame, measures: list[str], columns: list[str], profile: Profile,
) -> DataFrame:
    """Lay a family out in the report's ``columns``.

    The family has a ``period`` column and its ``measures`` under their base names. On
    current rows they fill the base columns, on prior rows the ``_ly`` columns; every
    other measure is 0 and every absent key NULL. A NULL measure stays NULL.
    """
    is_current = F.col("period") == F.lit(profile.current_label)
    out: list[Column] = []
    for c in columns:
        if c in family.columns and c not in measures:
            out.append(F.col(c))
        elif c in sc.REPORT_KEYS:
            out.append(F.lit(None).cast("date" if c == "calendar_date" else "string").alias(c))
        elif c in measures:
            out.append(F.when(is_current, F.col(c)).otherwise(F.lit(0)).cast("long").alias(c))
        elif c.endswith("_ly") and c[:-3] in measures:
            out.append(F.when(~is_current, F.col(c[:-3])).otherwise(F.lit(0)).cast("long").alias(c))
        else:
            out.append(F.lit(0).cast("long").alias(c))
    return family.select(*out)


def pad_subscription_families(families: DataFrame, columns: list[str], cfg: ReportConfig) -> DataFrame:
    """Lay the single-pass subscription aggregate out in the report's ``columns``.

    Each row belongs to one (family, period); its counts fill that family's columns for
    that period and every other measure is 0. Terminations of the two platform groups
    are combined here: with ``dedupe_rows`` equal counts report once, as the stack's
    whole-row de-duplication does, since those are the only rows of the stack that can
    be identical; otherwise they add up.
    """
    fam, period = F.col("family"), F.col("period")
    cur, pri = F.lit(MERGED.current_label), F.lit(MERGED.prior_label)
    tb, to = F.col("term_per_record"), F.col("term_other")
    both = F.coalesce(tb, F.lit(0)) + F.coalesce(to, F.lit(0))
    terms = F.when(tb == to, tb).otherwise(both) if cfg.dedupe_rows else both
    slots: dict[str, Column] = {}
    for family, suffix in ((subs.STARTS, ""), (subs.PAYMENTS, "_payment")):
        for i, name in enumerate(sc.subs_names(suffix)):
            value = F.col(f"c{i + 1}")
            slots[name] = F.when((fam == family) & (period == cur), value)
            slots[name + "_ly"] = F.when((fam == family) & (period == pri), value)
    slots["terminations"] = F.when((fam == subs.TERMINATIONS) & (period == cur), terms)
    slots["terminations_ly"] = F.when((fam == subs.TERMINATIONS) & (period == pri), terms)
    out = []
    for c in columns:
        if c in sc.REPORT_KEYS:
            out.append(F.col(c))
        elif c in slots:
            cond_value = slots[c]
            out.append(cond_value.otherwise(F.lit(0)).cast("long").alias(c))
        else:
            out.append(F.lit(0).cast("long").alias(c))
    return families.select(*out)


def merged_stack(inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """The ten merged-form families, padded to the report's columns and stacked.

    Traffic and signups share the attributed sessions; the three subscription families
    come from one enrichment and one aggregation."""
    columns = list(sc.REPORT_KEYS) + sc.MERGED_MEASURES
    both = [P.current_span(cfg, MERGED), P.prior_span(cfg, MERGED)]
    attributed = tr.attributed_sessions(inputs, cfg)
    traffic = tr.traffic(attributed, [tr.traffic_current_span(cfg), both[1]], cfg)
    signups = tr.signups(inputs, attributed, both, cfg)
    families = subs.subscription_families(enrich.enrich_subscriptions(inputs, cfg), cfg)
    return union_all([
        pad(traffic, ["sessions", "visitors"], columns, MERGED),
        pad(signups, ["signups"], columns, MERGED),
        pad_subscription_families(families, columns, cfg),
    ])


def funnel_report_merged(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The published daily funnel report: one row per (period, day, seven dimensions),
    each measure summed over the stacked families (NULL only if NULL in every
    contributing row)."""
    summed = merged_stack(inputs, cfg).groupBy(*sc.REPORT_KEYS).agg(
        *[F.sum(m).alias(m) for m in sc.MERGED_MEASURES]
    )
    return summed.select(F.lit(cfg.last_date).alias("last_date"), *sc.REPORT_KEYS, *sc.MERGED_MEASURES)


def funnel_report_true_counts(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The merged report with every stacked row kept, so equal termination counts of
    the two platform groups add up."""
    return funnel_report_merged(inputs, cfg.replace(dedupe_rows=False))


def stacked_families(inputs: Inputs, cfg: ReportConfig) -> list[tuple[DataFrame, list[str]]]:
    """The five stacked-form current families, each with period ``C``. The three
    subscription families share one preparation of the records."""
    prepared = enrich.enrich_subscriptions_stacked(inputs, cfg, rank="latest")
    attributed = tr.attributed_sessions(inputs, cfg)
    return [
        (subs.payments_distinct_family(prepared, inputs, cfg), sc.subs_names("_payment")),
        (subs.starts_distinct_family(prepared, inputs, cfg), sc.subs_names()),
        (tr.traffic_distinct(attributed, [tr.stacked_traffic_span(cfg)], cfg), ["sessions", "visitors"]),
        (tr.signups_total(inputs, [tr.stacked_signup_span(cfg)], cfg), ["signups"]),
        (subs.terminations_stacked_family(prepared, inputs, cfg).drop("platform_group"), ["terminations"]),
    ]


def with_prior_copy(family: DataFrame, profile: Profile, leap_day: str) -> DataFrame:
    """Every row of an aggregated ``family`` twice: as it is, and as last year's copy
    (``period`` the prior label, ``calendar_date`` one year later). Both copies come
    from one pass over the family, so it is aggregated once."""
    copy = F.explode(F.array(F.lit(profile.current_label), F.lit(profile.prior_label))).alias("_copy")
    shifted = F.col("_copy") == F.lit(profile.prior_label)
    day = F.col("calendar_date")
    return family.select("*", copy).withColumns({
        "period": F.col("_copy"),
        "calendar_date": F.when(shifted, add_years(day, 1, leap_day)).otherwise(day),
    }).drop("_copy")


def funnel_report_stacked(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The development form: five current families and their one-year-shifted copies,
    stacked as they are. Keys may repeat; measures are never NULL."""
    columns = sc.STACKED_COLUMNS
    return union_all([
        pad(with_prior_copy(df, STACKED, cfg.leap_day), measures, columns, STACKED)
        for df, measures in stacked_families(inputs, cfg)
    ])


def publish(report: DataFrame, name: str) -> DataFrame:
    """Store the report as a catalog table of its own, then point the view ``name`` at it.

    Every session of the catalog reads the view. Replacing it is one step, so readers see
    the previous run or this one, never a mix, and a run that fails leaves the previous
    report in place. Tables of earlier runs, ``<name>_run_<id>``, stay until dropped.
    """
    spark = report.sparkSession
    table = f"{name}_run_{uuid.uuid4().hex}"
    report.write.format("parquet").saveAsTable(table)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")
    return spark.table(name)


def published_catalog_report(
    spark: SparkSession, source: str, name: str, cfg: ReportConfig = ReportConfig()
) -> DataFrame:
    """The merged report over the inputs that the catalog database ``source`` names,
    published as the view ``name`` and read back through a session of its own.

    The inputs are checked before anything is written: if a table or column is missing or
    has another type, the run fails and the view keeps the earlier report.
    """
    publish(funnel_report_merged(load_catalog_inputs(spark, source), cfg), name)
    return spark.newSession().table(name)


def funnel_report_refresh(
    spark: SparkSession, source: str | Inputs, cfg: ReportConfig = ReportConfig(), name: str = "funnel_report",
    now=None,
) -> DataFrame:
    """The scheduled daily run.

    Reads the business date once, computes the merged report for it over the whole
    window and publishes it as the view ``name``. ``source`` is the folder of the stored
    tables, or an ``Inputs`` bundle such as :func:`load_catalog_inputs` returns. A rerun
    after a stop publishes the same rows from a new table.
    """
    cfg = cfg.replace(as_of=business_date(cfg.business_tz, now))
    inputs = load_inputs(spark, source) if isinstance(source, str) else source
    return publish(funnel_report_merged(inputs, cfg), name)

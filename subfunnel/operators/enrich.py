"""Classification and enrichment of coupons, transactions and subscription records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subfunnel.config import ReportConfig
from subfunnel.functions import labels
from subfunnel.operators import ranking
from subfunnel.sources.tables import Inputs

SUB_KEY = "dim_subscription_key"
CONTRACT = "recurly_subscription_id"
START = "subscription_start_date"


def classify_coupons(coupon_dim: DataFrame) -> DataFrame:
    """(dim_coupon_key, coupon_type) for every coupon row."""
    return coupon_dim.select(
        "dim_coupon_key",
        labels.coupon_type(F.col("dim_coupon_key"), F.col("discount_percent"), F.col("name")).alias("coupon_type"),
    )


def couponed_transactions(inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """Transactions carrying a real coupon (key above 0 and present in coupon_dim),
    with the coupon's type."""
    coupons = classify_coupons(inputs.coupon_dim)
    tx = inputs.subscription_transactions.where(F.col("dim_coupon_key") > 0)
    return tx.join(coupons, "dim_coupon_key", "inner")


def couponed_invoice_sequence(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Each couponed transaction numbered within its subscription from the earliest day
    (NULL days last), then the smaller coupon key, then the smaller transaction key."""
    tx = couponed_transactions(inputs, cfg)
    order = [F.asc_nulls_last("dim_date_key"), F.asc("dim_coupon_key"), F.asc("transaction_key")]
    return ranking.sequence(tx, SUB_KEY, F.col("dim_date_key"), order, "invoice_number").select(
        "transaction_key", SUB_KEY, "dim_coupon_key", "dim_date_key", "coupon_type", "invoice_number"
    )


def first_coupon(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The coupon of each subscription's earliest couponed transaction and its type.

    A ``min`` over (day is NULL, day, coupon key, type) picks the same row as invoice
    number 1 of :func:`couponed_invoice_sequence`; as an aggregate it is combined
    map-side, so a subscription with many transactions never gathers on one task.
    """
    tx = couponed_transactions(inputs, cfg)
    first = F.min(
        F.struct(
            F.col("dim_date_key").isNull().alias("late"), F.col("dim_date_key").alias("day"),
            F.col("dim_coupon_key").alias("coupon"), F.col("coupon_type").alias("type"),
        )
    )
    return tx.groupBy(SUB_KEY).agg(first.alias("_f")).select(
        SUB_KEY, F.col("_f.coupon").alias("dim_coupon_key"), F.col("_f.type").alias("coupon_type")
    )


def acquisition_offer(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """(dim_subscription_key, coupon_type_first_invoice) for every subscription record."""
    subs = inputs.subscription_dim.join(
        first_coupon(inputs, cfg).select(SUB_KEY, F.col("coupon_type").alias("_first_type")), SUB_KEY, "left"
    )
    return subs.select(SUB_KEY, _offer(cfg).alias("coupon_type_first_invoice"))


def paying_status(subscription_dim: DataFrame) -> DataFrame:
    """(dim_subscription_key, has_paying_subscription) for every subscription record."""
    return subscription_dim.select(SUB_KEY, _paying().alias("has_paying_subscription"))


def _offer(cfg: ReportConfig) -> Column:
    return labels.acquisition_offer(
        F.col("subscription_started_on_trial"), F.col(START), F.col("subscription_platform"),
        F.col("_first_type"), cfg.trial_cutoff, cfg.trial_platform,
    )


def _paying() -> Column:
    return labels.paying_status(
        F.col("first_successful_payment_date_aet"), F.col("first_successful_non_trivial_payment_date_aet")
    )


def _contract_order() -> list[Column]:
    """Latest start first (a NULL start counts as latest), ties to the larger key."""
    return [F.col(START).isNull(), F.col(START)]


def contract_record_sequence(inputs: Inputs) -> DataFrame:
    """Records of each contract numbered from the newest start, with the contract's
    record count. Records without a contract id are left out."""
    subs = inputs.subscription_dim.where(F.col(CONTRACT).isNotNull())
    order = [F.desc_nulls_first(START), F.desc(SUB_KEY)]
    return ranking.sequence(
        subs, CONTRACT, F.to_date(START), order, "record_index", newest_first=True, total="contract_records",
    ).select(SUB_KEY, CONTRACT, START, "record_index", "contract_records")


def latest_contract_record(inputs: Inputs) -> DataFrame:
    """The latest record of every contract, with all its columns unchanged."""
    subs = inputs.subscription_dim.where(F.col(CONTRACT).isNotNull())
    marked = ranking.latest_flag(subs, CONTRACT, _contract_order(), SUB_KEY, "_latest")
    return marked.where(F.col("_latest")).drop("_latest")


def _event_dates() -> list[Column]:
    return [
        F.to_date(START).alias("start_date"),
        F.to_date("termination_date").alias("termination_date"),
        F.to_date("first_successful_payment_date_aet").alias("payment_date"),
        F.to_date("first_successful_non_trivial_payment_date_aet").alias("non_trivial_payment_date"),
    ]


ENRICHED_COLUMNS = [
    SUB_KEY, CONTRACT, "subscription_platform", "channel", "sub_channel", "channel_detail",
    "geonetwork_country", "initial_plan", "coupon_type_first_invoice", "has_paying_subscription",
    "start_date", "termination_date", "payment_date", "non_trivial_payment_date",
    "plan_change", "is_first_subscription", "is_latest_in_contract",
]


def enrich_subscriptions(
    inputs: Inputs, cfg: ReportConfig = ReportConfig(), extra: tuple[str, ...] = (), ranked: bool = True
) -> DataFrame:
    """Subscription records of the merged report.

    Records whose channel or geo key matches no dimension row are dropped (inner
    lookups). ``is_latest_in_contract`` is decided on the raw table, before any record
    is dropped, so a newer record hides an older termination even if the newer one is
    later dropped; without ``ranked`` it is NULL, which saves two shuffles. ``extra`` names further subscription_dim columns to carry along.
    """
    subs = ranking.latest_flag(
        inputs.subscription_dim, CONTRACT, _contract_order(), SUB_KEY, "is_latest_in_contract"
    ) if ranked else inputs.subscription_dim.withColumn("is_latest_in_contract", F.lit(None).cast("boolean"))
    geo = inputs.geo_network.select("dim_geo_network_key", F.col("country").alias("geonetwork_country"))
    firsts = first_coupon(inputs, cfg).select(SUB_KEY, F.col("coupon_type").alias("_first_type"))
    joined = (
        subs.join(inputs.channel_dim, "dim_channel_key", "inner")
        .join(geo, "dim_geo_network_key", "inner")
        .join(firsts, SUB_KEY, "left")
    )
    return joined.select(
        SUB_KEY, CONTRACT, "subscription_platform", "channel", "sub_channel", "channel_detail",
        "geonetwork_country", "initial_plan",
        _offer(cfg).alias("coupon_type_first_invoice"), _paying().alias("has_paying_subscription"),
        *_event_dates(), "plan_change", "is_first_subscription", "is_latest_in_contract",
        *[c for c in extra if c not in ENRICHED_COLUMNS],
    )


def subscription_anchor_date(inputs: Inputs) -> DataFrame:
    """One row: ``max_date``, the latest start date of any subscription record."""
    return inputs.subscription_dim.agg(F.max(F.to_date(START)).alias("max_date"))


STACKED_COLUMNS = [
    SUB_KEY, "dim_channel_key", CONTRACT, "subscription_platform", "geonetwork_country",
    "initial_plan", "coupon_type_first_invoice", "has_paying_subscription",
    "start_date", "termination_date", "payment_date", "non_trivial_payment_date",
    "plan_change", "is_first_subscription",
]


def enrich_subscriptions_stacked(
    inputs: Inputs, cfg: ReportConfig = ReportConfig(), rank: str = "full"
) -> DataFrame:
    """Subscription records of the stacked report.

    Records starting on or after the latest start date in the data are dropped; the
    anchor is a scalar subquery, so it never passes through the driver. Geo is an
    optional lookup and the channel key is kept for the consumer to look up.

    ``rank="full"`` adds ``contract_rank``: the position among kept records of the same
    contract id (all NULL ids forming one group) by latest start, ties to the larger
    key. ``rank="latest"`` adds
    only the boolean ``is_contract_latest`` (rank 1), computed by an aggregate.
    """
    anchor = subscription_anchor_date(inputs).scalar()
    subs = inputs.subscription_dim.where(F.to_date(START) < anchor)
    geo = inputs.geo_network.select("dim_geo_network_key", F.col("country").alias("geonetwork_country"))
    firsts = first_coupon(inputs, cfg).select(SUB_KEY, F.col("coupon_type").alias("_first_type"))
    joined = subs.join(geo, "dim_geo_network_key", "left").join(firsts, SUB_KEY, "left")
    prepared = joined.select(
        SUB_KEY, "dim_channel_key", CONTRACT, "subscription_platform", "geonetwork_country",
        "initial_plan", _offer(cfg).alias("coupon_type_first_invoice"),
        _paying().alias("has_paying_subscription"), *_event_dates(),
        "plan_change", "is_first_subscription", F.col(START).alias("_start_ts"),
    )
    if rank == "none":
        return prepared.drop("_start_ts")
    if rank == "latest":
        marked = ranking.latest_flag(
            prepared, CONTRACT, [F.col("_start_ts").isNull(), F.col("_start_ts")], SUB_KEY,
            "is_contract_latest", null_group_is_group=True,
        )
        return marked.drop("_start_ts")
    if rank != "full":
        raise ValueError(f"rank must be 'full', 'latest' or 'none', not {rank!r}")
    order = [F.desc_nulls_first("_start_ts"), F.desc(SUB_KEY)]
    ranked = ranking.sequence(prepared, CONTRACT, F.to_date("_start_ts"), order, "contract_rank", newest_first=True)
    return ranked.select(*STACKED_COLUMNS, "contract_rank")

"""Do the payment dates that the report counts by agree with the billing transactions?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subfunnel.functions.dates import key_to_date
from subfunnel.operators.enrich import SUB_KEY
from subfunnel.sources.tables import Inputs


def payment_reconciliation(inputs: Inputs) -> DataFrame:
    """Subscription records whose first non-trivial payment date differs from the day of
    their first charge above 1 USD, or where only one of the two exists.

    Refunds don't undo a payment. ``finding`` says what is wrong; charges of a record that
    the subscription table lacks are an ``unknown record``.
    """
    recorded = inputs.subscription_dim.select(
        SUB_KEY, F.to_date("first_successful_non_trivial_payment_date_aet").alias("recorded_date"), F.lit(True).alias("known"))
    charges = inputs.subscription_transactions.where((F.col("transaction_type") == "charge") & (F.col("amount_usd") > 1))
    billed = charges.groupBy(SUB_KEY).agg(F.min(key_to_date(F.col("dim_date_key"))).alias("billed_date"))
    finding = F.when(F.col("known").isNull(), "unknown record").when(F.col("billed_date").isNull(), "not billed") \
        .when(F.col("recorded_date").isNull(), "not recorded").otherwise("other day")
    return recorded.join(billed, SUB_KEY, "full").where(~F.col("recorded_date").eqNullSafe(F.col("billed_date"))).select(
        SUB_KEY, "recorded_date", "billed_date", finding.alias("finding"))

"""Classification rules of coupons, acquisition offers and paying status.

The label strings are part of the report's output and must stay exactly as written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coupon types, in the order the rules are tried.
FULL_FREE = "full free"
NO_COUPON = "no coupon"
PARTIAL_FREE = "partial free"
# Acquisition offer of a trial start.
FREE_TRIAL = "free trial"
# Paying status labels, from most to least paid.
PAYING_ABOVE_TRIVIAL = "paying sub >$1"
PAYING_TRIVIAL = "paying sub $1 coupon or less"
NOT_PAYING = "on free trial/free coupon"


def coupon_type(key: Column, discount: Column, name: Column) -> Column:
    """First rule that holds: 100% discount, or a name containing "free" in any case,
    is full free; key 0 is no coupon; anything else is partial free. NULL inputs fail
    their rule."""
    return (
        F.when(discount == 100, F.lit(FULL_FREE))
        .when(F.lower(name).contains("free"), F.lit(FULL_FREE))
        .when(key == 0, F.lit(NO_COUPON))
        .otherwise(F.lit(PARTIAL_FREE))
    )


def acquisition_offer(
    on_trial: Column, start: Column, platform: Column, first_coupon_type: Column,
    trial_cutoff: dt.date, trial_platform: str,
) -> Column:
    """Free trial for trial starts on the trial platform from the cutoff on; otherwise
    the type of the first couponed invoice; otherwise no coupon. Never NULL."""
    is_trial = (
        on_trial.eqNullSafe(True)
        & (F.to_date(start) >= F.lit(trial_cutoff))
        & (platform == F.lit(trial_platform))
    )
    return F.when(F.coalesce(is_trial, F.lit(False)), F.lit(FREE_TRIAL)).otherwise(
        F.coalesce(first_coupon_type, F.lit(NO_COUPON))
    )


def paying_status(first_payment: Column, first_non_trivial_payment: Column) -> Column:
    """Paying status from the record's current payment dates. Never NULL."""
    return (
        F.when(first_non_trivial_payment.isNotNull(), F.lit(PAYING_ABOVE_TRIVIAL))
        .when(first_payment.isNotNull(), F.lit(PAYING_TRIVIAL))
        .otherwise(F.lit(NOT_PAYING))
    )

"""Small hand-built inputs for edge-case tests.

Rows are given as dicts; absent columns take the defaults below (a valid, in-range,
non-plan-change record with existing dimension keys), so each test states only what it
is about. All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from subfunnel import schema as sc
from subfunnel.sources.tables import Inputs


def ts(s: str) -> dt.datetime:
    """'2021-03-01' or '2021-03-01 10:00' as a naive timestamp."""
    return dt.datetime.fromisoformat(s) if " " in s else dt.datetime.fromisoformat(s + " 12:00")


SUB_DEFAULTS = dict(
    dim_user_key=1, recurly_subscription_id=None, subscription_platform="recurly",
    initial_plan="solo_monthly", dim_channel_key=1, dim_geo_network_key=1,
    subscription_start_date=ts("2021-03-01"), termination_date=None,
    first_successful_payment_date_aet=None, first_successful_non_trivial_payment_date_aet=None,
    subscription_started_on_trial=False, plan_change=False, is_first_subscription=True,
)


def frames(spark: SparkSession, **tables: list[dict]) -> Inputs:
    """Inputs with the given rows per table; tables not given hold one default
    dimension row (channels, geo) or nothing."""
    defaults = {
        sc.CHANNEL_DIM: [dict(dim_channel_key=1, channel="Direct", sub_channel="Direct", channel_detail="App")],
        sc.GEO_NETWORK: [dict(dim_geo_network_key=1, country="Australia", continent="Oceania")],
    }
    out = {}
    for t in sc.INPUT_TABLES:
        schema = sc.INPUT_SCHEMAS[t]
        rows = tables.get(t, defaults.get(t, []))
        base = SUB_DEFAULTS if t == sc.SUBSCRIPTION_DIM else {}
        full = [tuple(_value(f, {**base, **r}.get(f.name)) for f in schema.fields) for r in rows]
        out[t] = spark.createDataFrame(full, schema)
    return Inputs.from_frames(out)


def _value(field, v):
    if isinstance(field.dataType, T.DecimalType) and isinstance(v, (int, float)):
        return decimal.Decimal(str(v))
    return v


def subs(*rows: dict) -> list[dict]:
    """Subscription rows with keys 1, 2, ... unless given."""
    return [{"dim_subscription_key": i + 1, **r} for i, r in enumerate(rows)]

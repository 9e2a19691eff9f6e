"""Declared schemas of the eight inputs and the report's column layout."""

from __future__ import annotations

from pyspark.sql import types as T

# Input tables, by the file and catalog name they are stored under.
WEB_SESSIONS = "web_sessions"
SESSION_CHANNEL = "session_channel"
USER_SIGNUPS = "user_signups"
SUBSCRIPTION_DIM = "subscription_dim"
SUBSCRIPTION_TRANSACTIONS = "subscription_transactions"
COUPON_DIM = "coupon_dim"
CHANNEL_DIM = "channel_dim"
GEO_NETWORK = "geo_network"
# Successive exports of subscription records; the report itself doesn't read them.
SUBSCRIPTION_CHANGES = "subscription_changes"


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType(), T.BooleanType()

INPUT_SCHEMAS: dict[str, T.StructType] = {
    WEB_SESSIONS: _schema(
        ("sessionid", S), ("fullvisitorid", S), ("visitid", L), ("date_aest", TS),
        ("date", I), ("geonetwork_country", S), ("pageviews", I),
    ),
    SESSION_CHANNEL: _schema(
        ("sessionid", S), ("channel", S), ("sub_channel", S), ("channel_detail", S),
    ),
    USER_SIGNUPS: _schema(
        ("dim_user_key", L), ("sessionid", S), ("signup_date", TS), ("signup_source", S),
    ),
    SUBSCRIPTION_DIM: _schema(
        ("dim_subscription_key", L), ("dim_user_key", L), ("recurly_subscription_id", S),
        ("subscription_platform", S), ("initial_plan", S), ("dim_channel_key", L),
        ("dim_geo_network_key", L), ("subscription_start_date", TS), ("termination_date", TS),
        ("first_successful_payment_date_aet", TS),
        ("first_successful_non_trivial_payment_date_aet", TS),
        ("subscription_started_on_trial", B), ("plan_change", B), ("is_first_subscription", B),
    ),
    SUBSCRIPTION_TRANSACTIONS: _schema(
        ("transaction_key", L), ("dim_subscription_key", L), ("dim_coupon_key", L),
        ("dim_date_key", I), ("transaction_type", S), ("amount_usd", T.DecimalType(12, 2)),
    ),
    COUPON_DIM: _schema(
        ("dim_coupon_key", L), ("name", S), ("discount_percent", T.DecimalType(5, 2)),
        ("coupon_code", S),
    ),
    CHANNEL_DIM: _schema(
        ("dim_channel_key", L), ("channel", S), ("sub_channel", S), ("channel_detail", S),
    ),
    GEO_NETWORK: _schema(("dim_geo_network_key", L), ("country", S), ("continent", S)),
}

INPUT_TABLES = tuple(INPUT_SCHEMAS)

#: What an export says about a subscription record, without the record's key.
RECORD_STATE = tuple(f.name for f in INPUT_SCHEMAS[SUBSCRIPTION_DIM].fields[1:])

#: Every table the jobs read.
TABLE_SCHEMAS: dict[str, T.StructType] = INPUT_SCHEMAS | {
    SUBSCRIPTION_CHANGES: T.StructType([
        *_schema(("change_key", L), ("exported_at", TS)).fields, *INPUT_SCHEMAS[SUBSCRIPTION_DIM].fields,
    ]),
}

# Report keys. The first two are the period tag and the day; the other seven are the
# report dimensions.
CHANNEL_LEVELS = ("channel", "sub_channel", "channel_detail")
TRAFFIC_DIMS = CHANNEL_LEVELS + ("geonetwork_country",)
SUBSCRIPTION_DIMS = TRAFFIC_DIMS + (
    "initial_plan", "coupon_type_first_invoice", "has_paying_subscription",
)
DIMENSIONS = SUBSCRIPTION_DIMS
REPORT_KEYS = ("period", "calendar_date") + DIMENSIONS

# The six subscription counts; "_payment" and "_ly" suffixes derive the other families.
SUBS = (
    "first_subs", "return_subs", "total_subs",
    "first_subs_annual", "return_subs_annual", "total_subs_annual",
)


def subs_names(suffix: str = "") -> list[str]:
    """The six subscription measure names with a suffix, e.g. ``_payment_ly``."""
    return [m + suffix for m in SUBS]


def ly(names) -> list[str]:
    return [n + "_ly" for n in names]


# Merged form: column order of the published report (42 columns).
MERGED_MEASURES = (
    ["sessions", "visitors", "signups", "signups_ly"]
    + subs_names() + subs_names("_ly") + subs_names("_payment") + subs_names("_payment_ly")
    + ["terminations", "terminations_ly", "sessions_ly", "visitors_ly"]
)
MERGED_COLUMNS = ["last_date"] + list(REPORT_KEYS) + MERGED_MEASURES

# Stacked form: 41 columns, no last_date.
STACKED_MEASURES = (
    ["sessions", "visitors", "signups", "terminations",
     "sessions_ly", "visitors_ly", "signups_ly", "terminations_ly"]
    + subs_names() + subs_names("_ly") + subs_names("_payment") + subs_names("_payment_ly")
)
STACKED_COLUMNS = list(REPORT_KEYS) + STACKED_MEASURES


def report_schema(columns: list[str]) -> T.StructType:
    types = {"last_date": T.DateType(), "calendar_date": T.DateType()}
    return T.StructType(
        [T.StructField(c, types.get(c, T.StringType() if c in REPORT_KEYS else T.LongType()), True)
         for c in columns]
    )

"""Predictive scores trained with Spark ML on the report's own inputs.

Both models are logistic regressions over hashed categories (and, for
visitors, a few counts), fitted and applied by Spark ML's distributed estimators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subfunnel.config import ReportConfig
from subfunnel.operators import enrich
from subfunnel.operators.traffic import attributed_sessions
from subfunnel.sources.storage import stored
from subfunnel.sources.tables import Inputs

#: Features that all levels of the categories share, however many there are.
LEVEL_FEATURES = 1 << 14

CHURN_FEATURES = [
    "initial_plan", "channel", "sub_channel", "channel_detail", "geonetwork_country",
    "coupon_type_first_invoice", "subscription_platform", "subscription_started_on_trial",
    "is_first_subscription",
]


def _categorical_pipeline(categories: list[str], numeric: list[str] = ()) -> Pipeline:
    """Hash ``categories`` into a fixed number of features (NULL as its own level), assemble
    with ``numeric`` and fit a logistic regression on ``label``."""
    return Pipeline(stages=[
        FeatureHasher(inputCols=[f"_{c}_s" for c in categories], outputCol="_levels", numFeatures=LEVEL_FEATURES),
        VectorAssembler(inputCols=["_levels", *numeric], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def _as_levels(df: DataFrame, categories: list[str]) -> DataFrame:
    return df.select("*", *[F.coalesce(F.col(c).cast("string"), F.lit("(null)")).alias(f"_{c}_s") for c in categories])


def positive_probability() -> F.Column:
    """Probability of the positive class from a fitted classifier's output."""
    return vector_to_array(F.col("probability"))[1]


def churn_labelled(inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """Non-plan-change records with ``label`` = ended within 180 days of starting."""
    e = enrich.enrich_subscriptions(
        inputs, cfg, extra=("subscription_started_on_trial",), ranked=False
    ).where(F.col("plan_change") == F.lit(False))
    ended_soon = F.col("termination_date").isNotNull() & (F.datediff("termination_date", "start_date") < 180)
    return e.withColumn("label", F.when(ended_soon, 1.0).otherwise(0.0))


def churn_risk_scores(inputs: Inputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Risk that a record ends within 180 days of its start, for records started in
    [T - 360, T - 180), learned from records started before T - 360 days."""
    train_end = cfg.as_of - dt.timedelta(days=360)
    score_end = cfg.as_of - dt.timedelta(days=180)
    data = _as_levels(churn_labelled(inputs, cfg), CHURN_FEATURES)
    train = data.where(F.col("start_date") < F.lit(train_end))
    recent = data.where((F.col("start_date") >= F.lit(train_end)) & (F.col("start_date") < F.lit(score_end)))
    model = _categorical_pipeline(CHURN_FEATURES).fit(train)
    return model.transform(recent).select(
        enrich.SUB_KEY, positive_probability().cast("double").alias("churn_score")
    )


VISITOR_CATEGORIES = ["first_channel", "first_country"]
VISITOR_COUNTS = ["sessions", "active_days", "pageviews", "attributed_share"]


def visitor_histories(inputs: Inputs, earlier: dt.date, later: dt.date) -> DataFrame:
    """Per visitor, its history before ``earlier`` and before ``later``: session rows, days,
    pageviews and sessions with a channel (``earlier_rows``, ``later_rows`` ...). Both start
    with the same session, whose ``at``, channel and country are in ``first``. ``joined``
    and ``joins`` tell whether one of all its sessions led to a signup before ``earlier``,
    and from then to ``later``.

    One pass finds all of these, as sessions are by far the largest input."""
    signup_day = F.to_date("signup_date")
    signups = inputs.user_signups.where(signup_day < F.lit(later)).groupBy("sessionid").agg(
        F.max(signup_day < F.lit(earlier)).alias("joined"), F.max(signup_day >= F.lit(earlier)).alias("joins"))
    channel = inputs.session_channel.groupBy("sessionid").agg(F.min("channel").alias("channel"))
    sessions = inputs.web_sessions.where(F.col("fullvisitorid").isNotNull()).select(
        "sessionid", "fullvisitorid", "date_aest", "geonetwork_country", "pageviews")
    s = sessions.join(channel, "sessionid", "left").join(signups, "sessionid", "left").withColumn("day", F.to_date("date_aest"))

    counts = []
    for name, end in (("earlier", earlier), ("later", later)):
        before = F.col("day") < F.lit(end)
        counts += [
            F.count_if(before).alias(f"{name}_rows"),
            F.sum(F.when(before, F.col("pageviews"))).alias(f"{name}_pages"),
            F.count_if(before & F.col("channel").isNotNull()).alias(f"{name}_attributed"),
        ]
    before = F.col("day") < F.lit(later)
    first = F.struct(F.col("date_aest").alias("at"), "sessionid", "channel", F.col("geonetwork_country").alias("country"))
    # A visitor has few distinct days, however many its sessions are.
    visitors = s.groupBy("fullvisitorid").agg(
        *counts, F.collect_set(F.when(before, F.col("day"))).alias("days"), F.min(F.when(before, first)).alias("first"),
        F.coalesce(F.max("joined"), F.lit(False)).alias("joined"), F.coalesce(F.max("joins"), F.lit(False)).alias("joins"),
    ).where("later_rows > 0")
    return visitors.select(
        *[c for c in visitors.columns if c not in ("days", "first")], F.col("first").dropFields("sessionid").alias("first"),
        F.size(F.filter("days", lambda d: d < F.lit(earlier))).alias("earlier_days"), F.size("days").alias("later_days"))


def visitor_features(histories: DataFrame, name: str) -> DataFrame:
    """The model's features from the ``name`` history of each visitor that has one, with
    the other columns of ``histories``."""
    # Counts enter on a log scale, so a crawler's extreme history does not dominate.
    rows = F.col(f"{name}_rows")
    features = histories.where(rows > 0).select(
        "fullvisitorid", "joined", "joins", rows.alias("sessions_n"),
        F.log1p(rows).alias("sessions"), F.log1p(f"{name}_days").alias("active_days"),
        F.log1p(F.coalesce(f"{name}_pages", F.lit(0))).alias("pageviews"),
        (F.col(f"{name}_attributed") / rows).alias("attributed_share"),
        F.col("first.channel").alias("first_channel"), F.col("first.country").alias("first_country"),
    )
    return _as_levels(features, VISITOR_CATEGORIES)


def _labelled(histories: DataFrame) -> DataFrame:
    return visitor_features(histories, "earlier").withColumn("label", F.col("joins").cast("double"))


def signup_training_set(inputs: Inputs, cfg: ReportConfig, history_end: dt.date, horizon_days: int) -> DataFrame:
    """Visitors' history before ``history_end`` with ``label`` = signed up within the
    following ``horizon_days``."""
    return _labelled(visitor_histories(inputs, history_end, history_end + dt.timedelta(days=horizon_days)))


def _signup_pipeline() -> Pipeline:
    return _categorical_pipeline(VISITOR_CATEGORIES, VISITOR_COUNTS)


def fit_signup_model(inputs: Inputs, cfg: ReportConfig, history_end: dt.date, horizon_days: int):
    """A fitted pipeline scoring a visitor's history for a signup within the horizon."""
    return _signup_pipeline().fit(stored(signup_training_set(inputs, cfg, history_end, horizon_days), "visitor-histories"))


def signup_propensity(inputs: Inputs, cfg: ReportConfig = ReportConfig(), horizon_days: int = 180) -> DataFrame:
    """Probability that each visitor signs up within ``horizon_days``, from its session
    history.

    The model learns how history up to ``T - horizon`` relates to signing up in the
    following ``horizon`` days, then scores every visitor's history up to ``T``.
    Output: fullvisitorid, sessions (rows before T), signed_up (a signup before T) and
    propensity."""
    histories = stored(visitor_histories(inputs, cfg.as_of - dt.timedelta(days=horizon_days), cfg.as_of), "visitor-histories")
    model = _signup_pipeline().fit(_labelled(histories))
    return model.transform(visitor_features(histories, "later")).select(
        "fullvisitorid", F.col("sessions_n").alias("sessions"), (F.col("joined") | F.col("joins")).alias("signed_up"),
        positive_probability().cast("double").alias("propensity"),
    )

"""The subscription records as they were known in the past.

Records are exported again whenever they change. Their successive exports show which state
a past run of the report saw, and when a state began and ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subfunnel import schema as sc
from subfunnel.operators.enrich import SUB_KEY


def records_known_on(changes: DataFrame, day: dt.date) -> DataFrame:
    """The subscription records as the last export up to and including ``day`` left them,
    with the columns of ``subscription_dim``. Records first exported later are missing.

    Of exports at one time the one with the larger ``change_key`` counts.
    """
    state = F.max_by(F.struct(*sc.RECORD_STATE), F.struct("exported_at", "change_key")).alias("state")
    known = changes.where(F.col("exported_at") < F.lit(day + dt.timedelta(days=1)))
    return known.groupBy(SUB_KEY).agg(state).select(SUB_KEY, "state.*")


def subscription_record_history(changes: DataFrame) -> DataFrame:
    """One row per version of a record: its state and the exports between which it held.

    Exports that repeat the state before them extend the version; a state that returns
    after another one is a new version. ``valid_to`` is null for a record's current version.
    """
    # One row for each record and export, so a record has no more rows than there were exports.
    exports = changes.groupBy(SUB_KEY, "exported_at").agg(
        F.max_by(F.struct(*sc.RECORD_STATE), "change_key").alias("state"))
    in_time = Window.partitionBy(SUB_KEY).orderBy("exported_at")
    begins = ~F.col("state").eqNullSafe(F.lag("state").over(in_time))
    versions = exports.withColumn("begins", begins).where("begins")
    return versions.select(
        SUB_KEY, F.col("exported_at").alias("valid_from"), F.lead("exported_at").over(in_time).alias("valid_to"), "state.*")

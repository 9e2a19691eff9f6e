"""Structured Streaming jobs over arriving export files.

Sources are folders that receive Parquet files; each job reads them as a file stream
with the declared schema and runs until the files present are drained
(``availableNow``), so a scheduler can start it repeatedly. A restart resumes from the
checkpoint: no file is lost or read twice.

Aggregating jobs keep their running aggregates in Spark's state store (no watermark,
so late rows still count in their own day) and emit changed groups each micro-batch.
The changes are appended as ``_batch=<id>`` to the updates since the last snapshot. Once
a run has drained its source, it folds them and that snapshot into a new one, with the
latest batch's values for each group, and then names it in a table of snapshots, by one
row in one file. Readers use the snapshot named last, so they see whole runs only and read
no more rows than there are groups. A run that stops anywhere before loses nothing: the
next one goes on in the same updates, where a batch that is run again writes the same values.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from subfunnel import schema as sc
from subfunnel.config import ReportConfig
from subfunnel.functions import periods as P
from subfunnel.operators import enrich, traffic as tr
from subfunnel.schema import CHANNEL_LEVELS, TRAFFIC_DIMS
from subfunnel.sources.storage import shared_path
from subfunnel.sources.tables import Inputs

SID = "sessionid"
SNAPSHOTS = "number long, path string"


def file_stream(
    spark: SparkSession, folder: str, table: str, glob: str = "*.parquet", max_files: int | None = None,
) -> DataFrame:
    """Files matching ``glob`` in ``folder`` as a stream of ``table`` rows with the
    table's declared schema, oldest files first.

    ``folder`` may also name a single file, which Spark streams only as a match of a
    pattern. A file counts however old its time stamp is.
    Each path is read once: a file that is overwritten under its name is not read again.
    """
    reader = spark.readStream.schema(sc.TABLE_SCHEMAS[table]).option("pathGlobFilter", glob)
    reader = reader.option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    *start, end = folder.rstrip("/")
    return reader.parquet("".join(start) + (end if end in "*?]}" else f"[{end}]"))


def default_state_dir(spark: SparkSession, job: str, *identity: str) -> str:
    """A stable folder for ``job``'s checkpoint and output, under the shared checkpoint
    folder, named after what the job reads so a rerun resumes the same state."""
    digest = hashlib.sha1("|".join((job, *identity)).encode()).hexdigest()[:16]
    return shared_path(spark, "streams", f"{job}-{digest}")


def ingest(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append the stream's rows to the Parquet table at ``table_path``, exactly once:
    the file sink records each committed batch in the table's own log."""
    query = (
        stream.writeStream.format("parquet").outputMode("append")
        .option("path", table_path).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def ingest_web_sessions(
    spark: SparkSession, source: str, table_path: str | None = None, state_dir: str | None = None,
    glob: str = "*.parquet", max_files: int | None = None,
) -> DataFrame:
    """Append arriving web-session files in ``source`` to the sessions table and
    return the table. The table is read through its commit log, so only committed
    batches are visible."""
    state_dir = state_dir or default_state_dir(spark, "ingest_web_sessions", source, glob)
    table_path = table_path or posixpath.join(state_dir, "table")
    ingest(file_stream(spark, source, sc.WEB_SESSIONS, glob, max_files), table_path, posixpath.join(state_dir, "checkpoint"))
    return spark.read.schema(sc.INPUT_SCHEMAS[sc.WEB_SESSIONS]).parquet(table_path)


def last_snapshot(spark: SparkSession, state_dir: str) -> tuple[int, str | None]:
    """Number and path of the snapshot that readers use; 0 and None before the first."""
    named = posixpath.join(state_dir, "snapshots")
    spark.createDataFrame([], SNAPSHOTS).write.mode("ignore").parquet(named)
    last = spark.read.schema(SNAPSHOTS).parquet(named).agg(F.max(F.struct("number", "path")).alias("last")).first().last
    return (last.number, last.path) if last else (0, None)


def updates_since(state_dir: str, number: int) -> str:
    """Folder of the updates that snapshot ``number`` doesn't hold yet."""
    return posixpath.join(state_dir, f"updates-{number}" if number else "updates")


def run_updates(aggregated: DataFrame, state_dir: str) -> None:
    """Run a streaming aggregation in update mode until its source is drained,
    appending each batch's changed groups to the updates since the last snapshot."""
    updates = updates_since(state_dir, last_snapshot(aggregated.sparkSession, state_dir)[0])
    # Updates are readable, and empty, before any batch has written.
    empty = aggregated.sparkSession.createDataFrame([], aggregated.schema)
    empty.write.mode("ignore").parquet(posixpath.join(updates, "_batch=-1"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(posixpath.join(updates, f"_batch={batch_id}"))

    query = (
        aggregated.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", posixpath.join(state_dir, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def write_snapshot(spark: SparkSession, state_dir: str, schema: StructType, keys: list[str]) -> str:
    """Folds the last snapshot and the updates since into a new one, and returns its path.
    Readers don't use it until :func:`name_snapshot`."""
    number, path = last_snapshot(spark, state_dir)
    updates = updates_since(state_dir, number)
    stored = StructType(schema.fields + [StructField("_batch", LongType())])
    rows = spark.read.schema(stored).option("basePath", updates).parquet(posixpath.join(updates, "_batch=*"))
    if path:
        rows = rows.unionByName(spark.read.schema(stored).parquet(path))
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = F.max_by(F.struct(*values, "_batch"), "_batch").alias("_latest")
    folded = posixpath.join(state_dir, f"snapshot-{number + 1}-{uuid.uuid4().hex}")
    rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*").write.parquet(folded)
    return folded


def name_snapshot(spark: SparkSession, state_dir: str, path: str) -> None:
    """Lets readers use the snapshot at ``path`` from now on."""
    row = [(last_snapshot(spark, state_dir)[0] + 1, path)]
    spark.createDataFrame(row, SNAPSHOTS).coalesce(1).write.mode("append").parquet(posixpath.join(state_dir, "snapshots"))


def _result(spark, aggregated: DataFrame, state_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    schema = aggregated.select(*keys, *values).schema
    run_updates(aggregated, state_dir)
    path = write_snapshot(spark, state_dir, schema, keys)
    name_snapshot(spark, state_dir, path)
    return spark.read.schema(schema).parquet(path)


def streaming_daily_traffic(
    spark: SparkSession, source: str, session_channel: DataFrame, cfg: ReportConfig = ReportConfig(),
    state_dir: str | None = None, glob: str = "*.parquet", max_files: int | None = None,
) -> DataFrame:
    """Daily sessions and distinct visitors per channel levels and country, kept
    current from the session stream (attribution is a static table).

    State is per (day, dimensions, visitor), so distinct visitors stay exact however
    late a session arrives; the answer aggregates the current state per day."""
    state_dir = state_dir or default_state_dir(spark, "streaming_daily_traffic", source, glob, cfg.as_of.isoformat())
    sessions = file_stream(spark, source, sc.WEB_SESSIONS, glob, max_files)
    attributed = sessions.where(F.col("date") < F.lit(cfg.as_of_key)).join(session_channel, SID, "left").select(
        F.to_date("date_aest").alias("calendar_date"), SID, "fullvisitorid", "geonetwork_country", *CHANNEL_LEVELS,
    ).where(F.col("calendar_date") >= F.lit(cfg.current_start))
    keys = ["calendar_date", *TRAFFIC_DIMS, "fullvisitorid"]
    per_visitor = attributed.groupBy(*keys).agg(F.count(SID).alias("rows"))
    state = _result(spark, per_visitor, state_dir, keys, ["rows"])
    return state.groupBy("calendar_date", *TRAFFIC_DIMS).agg(
        F.sum("rows").cast("long").alias("sessions"), F.count("fullvisitorid").alias("visitors")
    )


def streaming_daily_signups(
    spark: SparkSession, source: str, inputs: Inputs, cfg: ReportConfig = ReportConfig(),
    state_dir: str | None = None, glob: str = "*.parquet", max_files: int | None = None,
) -> DataFrame:
    """Daily signups per channel levels and country, kept current from the signup
    stream; sessions and attribution are static tables in their final state.

    Each signup counts once per pair of (attributed session row, attribution row) of
    its session id, as the batch family does; the two multiplicities are static
    per-session counts joined to the stream."""
    state_dir = state_dir or default_state_dir(spark, "streaming_daily_signups", source, glob, cfg.as_of.isoformat())
    span = P.current_span(cfg)
    signups = file_stream(spark, source, sc.USER_SIGNUPS, glob, max_files).select(
        SID, F.to_date("signup_date").alias("calendar_date")
    ).where((F.col("calendar_date") >= F.lit(span.lo)) & (F.col("calendar_date") < F.lit(span.hi)))
    countries = tr.attributed_sessions(inputs, cfg).groupBy(SID, "geonetwork_country").agg(F.count(F.lit(1)).alias("_na"))
    levels = inputs.session_channel.groupBy(SID, *CHANNEL_LEVELS).agg(F.count(F.lit(1)).alias("_nb"))
    weight: Column = F.coalesce(F.col("_na"), F.lit(1)) * F.coalesce(F.col("_nb"), F.lit(1))
    keyed = signups.where(F.col(SID).isNotNull()).join(countries, SID, "left").join(levels, SID, "left") \
        .select("calendar_date", *TRAFFIC_DIMS, weight.alias("_w"))
    unkeyed = signups.where(F.col(SID).isNull()).select(
        "calendar_date", *[F.lit(None).cast("string").alias(c) for c in TRAFFIC_DIMS], F.lit(1).cast("long").alias("_w")
    )
    keys = ["calendar_date", *TRAFFIC_DIMS]
    counts = keyed.unionByName(unkeyed).groupBy(*keys).agg(F.sum("_w").cast("long").alias("signups"))
    return _result(spark, counts, state_dir, keys, ["signups"])


def streaming_first_coupon(
    spark: SparkSession, source: str, inputs: Inputs, cfg: ReportConfig = ReportConfig(),
    state_dir: str | None = None, glob: str = "*.parquet", max_files: int | None = None,
) -> DataFrame:
    """Each subscription's first couponed transaction, kept current as transactions
    stream in: a transaction arriving later but dated earlier (or tied on the day with a
    smaller coupon key) replaces the answer."""
    state_dir = state_dir or default_state_dir(spark, "streaming_first_coupon", source, glob)
    coupons = enrich.classify_coupons(inputs.coupon_dim)
    tx = file_stream(spark, source, sc.SUBSCRIPTION_TRANSACTIONS, glob, max_files).where(F.col("dim_coupon_key") > 0)
    joined = tx.join(coupons, "dim_coupon_key", "inner")
    first = F.min(F.struct(
        F.col("dim_date_key").isNull().alias("late"), F.col("dim_date_key").alias("day"),
        F.col("dim_coupon_key").alias("coupon"), F.col("coupon_type").alias("type"),
    ))
    firsts = joined.groupBy(enrich.SUB_KEY).agg(first.alias("_f")).select(
        enrich.SUB_KEY, F.col("_f.coupon").alias("dim_coupon_key"), F.col("_f.type").alias("coupon_type")
    )
    return _result(spark, firsts, state_dir, [enrich.SUB_KEY], ["dim_coupon_key", "coupon_type"])


def streaming_current_subscriptions(
    spark: SparkSession, source: str, state_dir: str | None = None, glob: str = "*.parquet", max_files: int | None = None,
) -> DataFrame:
    """The subscription records as last exported, kept current as exports of changed
    records stream in. An older export that arrives late, or a repeated one, changes nothing;
    of exports at one time the one with the larger ``change_key`` counts."""
    state_dir = state_dir or default_state_dir(spark, "streaming_current_subscriptions", source, glob)
    changes = file_stream(spark, source, sc.SUBSCRIPTION_CHANGES, glob, max_files)
    columns = ["exported_at", *sc.RECORD_STATE]
    latest = F.max_by(F.struct(*columns), F.struct("exported_at", "change_key")).alias("latest")
    current = changes.groupBy(enrich.SUB_KEY).agg(latest).select(enrich.SUB_KEY, "latest.*")
    return _result(spark, current, state_dir, [enrich.SUB_KEY], columns)

"""Checks of the eight inputs against their declared schemas and the key assumptions
the report relies on. Data is read as stored and never changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel import schema as sc
from subfunnel.functions.dates import key_to_date
from subfunnel.operators.ranking import union_all
from subfunnel.sources.tables import read_raw, schema_problems

KEYED = (sc.SUBSCRIPTION_DIM, sc.SUBSCRIPTION_TRANSACTIONS, sc.COUPON_DIM, sc.CHANNEL_DIM, sc.GEO_NETWORK)
DATE_KEYS = {sc.WEB_SESSIONS: "date", sc.SUBSCRIPTION_TRANSACTIONS: "dim_date_key"}


def _row(spark: SparkSession, table: str, check: str, checked, failing) -> DataFrame:
    return spark.range(1).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
        F.lit(checked).cast("long").alias("rows_checked"), F.lit(failing).cast("long").alias("failing"),
    )


def _check(df: DataFrame, table: str, check: str, failing) -> DataFrame:
    """A one-row result counting ``failing`` rows over the whole table."""
    return df.agg(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
        F.count(F.lit(1)).alias("rows_checked"), F.count(F.when(failing, 1)).alias("failing"),
    )


def _as_declared(df: DataFrame, table: str) -> DataFrame:
    """``df`` with retyped columns read as their declared type, NULL where that fails."""
    return df.withColumns({
        f.name: F.col(f.name).cast("string").try_cast(f.dataType)
        for f in sc.INPUT_SCHEMAS[table].fields if f.name in df.columns and df.schema[f.name].dataType != f.dataType
    })


def _orphans(frames: dict[str, DataFrame], table: str, dim: str, key: str, check: str, least: int | None = None) -> list[DataFrame]:
    """Rows whose ``key`` (above ``least``) is in no row of ``dim``; no result where either
    lacks the column, which the schema check reports."""
    if key not in frames[table].columns or key not in frames[dim].columns:
        return []
    known = frames[dim].select(F.col(key).alias("_k")).distinct().withColumn("_found", F.lit(True))
    marked = frames[table].select(key).join(known, F.col(key) == F.col("_k"), "left")
    applies = F.col(key).isNotNull() if least is None else F.col(key) > least
    return [_check(marked, table, check, applies & F.col("_found").isNull())]


def validate_inputs(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, check) with the rows checked and the rows failing."""
    spark = next(iter(frames.values())).sparkSession
    out = []
    for table in sc.INPUT_TABLES:
        df = frames[table]
        declared = sc.INPUT_SCHEMAS[table]
        out.append(_row(spark, table, "schema", len(declared.fields), len(schema_problems(df, table))))
        first = declared.fields[0].name
        if first in df.columns:
            out.append(_check(df, table, "null_first_column", F.col(first).isNull()))
        if table in KEYED and first in df.columns:
            counts = df.groupBy(first).agg(F.count(F.lit(1)).alias("_n"))
            dup = counts.agg(
                F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("check_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_checked"),
                F.coalesce(F.sum(F.when(F.col(first).isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0)).alias("failing"),
            )
            out.append(dup)
        if table in DATE_KEYS and DATE_KEYS[table] in df.columns:
            out.append(_check(_as_declared(df, table), table, "bad_date_key", key_to_date(F.col(DATE_KEYS[table])).isNull()))
    typed = {t: _as_declared(df, t) for t, df in frames.items()}
    out += _orphans(typed, sc.SUBSCRIPTION_DIM, sc.CHANNEL_DIM, "dim_channel_key", "orphan_channel")
    out += _orphans(typed, sc.SUBSCRIPTION_DIM, sc.GEO_NETWORK, "dim_geo_network_key", "orphan_geo")
    out += _orphans(typed, sc.SUBSCRIPTION_TRANSACTIONS, sc.COUPON_DIM, "dim_coupon_key", "orphan_coupon", 0)
    return union_all(out)


def validate_stored_inputs(spark: SparkSession, base: str) -> DataFrame:
    """:func:`validate_inputs` over the tables stored as ``<base>/<table>.parquet``."""
    return validate_inputs({t: read_raw(spark, base, t) for t in sc.INPUT_TABLES})

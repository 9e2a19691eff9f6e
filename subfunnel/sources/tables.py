"""Reading the eight inputs.

Each table is read from Parquet (or the catalog) and checked against its declared
schema before any work is planned, then narrowed to the declared columns in declared
order. A missing column or a changed type fails fast instead of producing a silently
wrong report.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from subfunnel import schema as sc


class SchemaMismatch(ValueError):
    """An input lacks a declared column or stores it with another type."""


def schema_problems(df: DataFrame, table: str) -> list[str]:
    """Declared columns of ``table`` that ``df`` lacks or types differently."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in sc.TABLE_SCHEMAS[table].fields:
        if f.name not in actual:
            problems.append(f"{table}.{f.name} is missing")
        elif actual[f.name] != f.dataType:
            problems.append(
                f"{table}.{f.name} is {actual[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    return problems


def conform(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the declared schema and select the declared columns."""
    problems = schema_problems(df, table)
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[f.name for f in sc.TABLE_SCHEMAS[table].fields])


def table_path(base: str, table: str) -> str:
    return os.path.join(base, f"{table}.parquet")


def read_raw(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The table as stored, with the file's own schema."""
    return spark.read.parquet(table_path(base, table))


def read_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The table, validated and narrowed to its declared schema."""
    return conform(read_raw(spark, base, table), table)


@dataclass(frozen=True)
class Inputs:
    """The eight inputs of the funnel report."""

    web_sessions: DataFrame
    session_channel: DataFrame
    user_signups: DataFrame
    subscription_dim: DataFrame
    subscription_transactions: DataFrame
    coupon_dim: DataFrame
    channel_dim: DataFrame
    geo_network: DataFrame

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "Inputs":
        """Validate and narrow already-loaded frames keyed by table name."""
        return cls(**{t: conform(frames[t], t) for t in sc.INPUT_TABLES})

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def load_inputs(spark: SparkSession, base: str) -> Inputs:
    """Read and validate the eight inputs stored as ``<base>/<table>.parquet``.

    Listing the files and reading a footer for each table's schema is a small Spark job
    per table; the eight run side by side from driver threads."""
    with ThreadPoolExecutor(len(sc.INPUT_TABLES)) as pool:
        frames = pool.map(lambda t: read_table(spark, base, t), sc.INPUT_TABLES)
        return Inputs(**dict(zip(sc.INPUT_TABLES, frames)))


def name_inputs(spark: SparkSession, base: str, database: str) -> None:
    """Give the eight inputs stored under ``base`` catalog names in ``database``, which is
    created if it's missing. The names are views, so a table may be one file or many."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in sc.INPUT_TABLES:
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{table} AS SELECT * FROM parquet.`{table_path(base, table)}`")


def load_catalog_inputs(spark: SparkSession, database: str | None = None) -> Inputs:
    """Read and validate the eight inputs from catalog tables of the same names."""
    prefix = f"{database}." if database else ""
    return Inputs(**{t: conform(spark.table(prefix + t), t) for t in sc.INPUT_TABLES})

"""Reading the inputs: a table that lacks a declared column, or stores it with another
type, stops the run before any work is planned."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from subfunnel.schema import INPUT_TABLES
from subfunnel.sources.tables import SchemaMismatch, load_inputs
from subfunnel.sources.validation import validate_inputs


def _copy(base: str, change: dict) -> str:
    out = tempfile.mkdtemp(prefix="run-inputs-")
    for t in INPUT_TABLES:
        table = pq.read_table(os.path.join(base, f"{t}.parquet"))
        pq.write_table(change.get(t, lambda x: x)(table), os.path.join(out, f"{t}.parquet"))
    return out


def test_stored_tables_load(spark, sf0001):
    inputs = load_inputs(spark, sf0001)
    assert inputs.coupon_dim.columns[0] == "dim_coupon_key"


def test_missing_column_fails_fast(spark, sf0001):
    folder = _copy(sf0001, {"coupon_dim": lambda t: t.drop_columns(["discount_percent"])})
    with pytest.raises(SchemaMismatch, match="coupon_dim.discount_percent is missing"):
        load_inputs(spark, folder)


def test_changed_type_fails_fast(spark, sf0001):
    def as_text(t: pa.Table) -> pa.Table:
        i = t.schema.get_field_index("pageviews")
        return t.set_column(i, "pageviews", t.column("pageviews").cast(pa.string()))

    folder = _copy(sf0001, {"web_sessions": as_text})
    with pytest.raises(SchemaMismatch, match="web_sessions.pageviews is string"):
        load_inputs(spark, folder)


def test_validation_reports_missing_and_retyped_columns(spark, sf0001):
    frames = load_inputs(spark, sf0001).as_dict()
    frames["subscription_dim"] = frames["subscription_dim"].drop("dim_channel_key")
    frames["coupon_dim"] = frames["coupon_dim"].withColumn("dim_coupon_key", F.col("dim_coupon_key").cast("string"))
    found = {(r.table_name, r.check_name): r.failing for r in validate_inputs(frames).collect()}
    assert found["subscription_dim", "schema"] == found["coupon_dim", "schema"] == 1
    assert ("subscription_dim", "orphan_channel") not in found
    assert ("subscription_transactions", "orphan_coupon") in found

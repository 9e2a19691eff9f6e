"""Publishing the report under a catalog name."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import bag, spark_rows
from subfunnel import jobs, schema as sc
from subfunnel.config import ReportConfig
from subfunnel.plans import report
from subfunnel.sources.tables import SchemaMismatch, load_inputs, name_inputs


def test_another_session_reads_the_report_of_the_last_run(spark, sf0001):
    want = bag(spark_rows(report.funnel_report_merged(load_inputs(spark, sf0001))))
    shown = jobs.published_catalog_report(spark, sf0001)
    assert shown.sparkSession is not spark
    assert bag(spark_rows(shown)) == want
    jobs.published_catalog_report(spark, sf0001)
    assert bag(spark_rows(spark.newSession().table("funnel_report_catalog"))) == want


@pytest.mark.parametrize("damage", ["column", "type", "table"])
def test_a_failed_run_leaves_the_earlier_report(spark, sf0001, damage):
    source, name = f"damaged_{damage}", f"report_before_{damage}"
    name_inputs(spark, sf0001, source)
    before = bag(spark_rows(report.published_catalog_report(spark, source, name)))
    table = f"{source}.{sc.SUBSCRIPTION_DIM}"
    stored = f"parquet.`{sf0001}/{sc.SUBSCRIPTION_DIM}.parquet`"
    spark.sql(f"DROP VIEW {table}")
    if damage == "column":
        spark.sql(f"CREATE VIEW {table} AS SELECT * EXCEPT (plan_change) FROM {stored}")
    if damage == "type":
        spark.sql(f"CREATE VIEW {table} AS SELECT * EXCEPT (plan_change), string(plan_change) AS plan_change FROM {stored}")
    with pytest.raises(Exception) as problem:
        report.published_catalog_report(spark, source, name, ReportConfig(as_of=dt.date(2022, 5, 1)))
    assert damage == "table" or isinstance(problem.value, SchemaMismatch)
    assert bag(spark_rows(spark.newSession().table(name))) == before


def test_reading_roll_ups_publishes_nothing(spark, sf0001):
    published = bag(spark_rows(jobs.funnel_report_merged(spark, sf0001)))
    other_day = ReportConfig(as_of=dt.date(2021, 5, 1))
    jobs.yoy_daily_comparison(spark, sf0001, other_day).count()
    assert jobs.report_consistency_check(spark, sf0001, other_day).count() == 0
    assert bag(spark_rows(spark.table("funnel_report_merged"))) == published

"""The scheduled run: it reports as of the business date read from the clock, publishes
only after the run's rows are written, and a rerun publishes the same rows from a new
folder without touching the earlier one."""

from __future__ import annotations

import datetime as dt
import posixpath

from compare import bag, spark_rows
from subfunnel import jobs
from subfunnel.config import ReportConfig
from subfunnel.plans import report
from subfunnel.sources.tables import load_catalog_inputs, load_inputs


def test_refresh_publishes_the_report_of_the_business_date(spark, sf0001):
    # 15:00 UTC on 14 June is already 15 June in the business time zone.
    now = dt.datetime(2022, 6, 14, 15, 0, tzinfo=dt.timezone.utc)
    want = bag(spark_rows(report.funnel_report_merged(load_inputs(spark, sf0001), ReportConfig(as_of=dt.date(2022, 6, 15)))))

    first = report.funnel_report_refresh(spark, sf0001, now=now, name="funnel_report_refresh_test")
    assert bag(spark_rows(spark.table("funnel_report_refresh_test"))) == want
    first_folder = posixpath.dirname(first.inputFiles()[0])

    again = report.funnel_report_refresh(spark, sf0001, now=now, name="funnel_report_refresh_test")
    assert posixpath.dirname(again.inputFiles()[0]) != first_folder
    assert bag(spark_rows(spark.table("funnel_report_refresh_test"))) == want
    assert bag(spark_rows(spark.read.parquet(first_folder))) == want


def test_other_sessions_read_the_published_report(spark, sf0001):
    shown = jobs.funnel_report_merged(spark, sf0001)
    assert spark.newSession().table("funnel_report_merged").count() == shown.count() > 0


def test_refresh_reads_catalog_tables(spark, sf0001):
    for table, frame in load_inputs(spark, sf0001).as_dict().items():
        frame.createOrReplaceTempView(table)
    now = dt.datetime(2022, 6, 14, 15, 0, tzinfo=dt.timezone.utc)
    found = report.funnel_report_refresh(spark, load_catalog_inputs(spark), now=now, name="funnel_report_of_catalog")
    want = report.funnel_report_merged(load_inputs(spark, sf0001), ReportConfig(as_of=dt.date(2022, 6, 15)))
    assert bag(spark_rows(found)) == bag(spark_rows(want))

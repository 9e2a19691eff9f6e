"""Plan properties: work stays in the JVM, no pairwise products, window bounds reach
the scans, and results do not depend on how the inputs are partitioned."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import bag, spark_rows
from subfunnel import jobs
from subfunnel.config import ReportConfig
from subfunnel.plans import report
from subfunnel.sources.tables import Inputs, load_inputs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

BATCH_JOBS = [
    "funnel_report_merged", "funnel_report_stacked", "enriched_subscriptions_stacked", "validate_inputs",
    "attribution_multiplicity", "report_consistency_check", "contract_history", "coupon_redemptions_daily",
    "approx_daily_visitors", "payment_delay_quantiles", "signup_to_subscription_conversion",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_or_pairwise_products(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"


def test_window_bounds_reach_the_scans(spark, sf0001):
    text = plan_text(report.funnel_report_merged(load_inputs(spark, sf0001)))
    assert "LessThan(date,20220615)" in text
    assert "GreaterThanOrEqual(subscription_start_date,2019-01-01T00:00)" in text
    assert "GreaterThanOrEqual(signup_date,2019-01-01T00:00)" in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.daily_traffic(spark, sf0001))
    assert "pageviews" not in text and "visitid" not in text


def test_repartitioned_inputs_give_the_same_report(spark, sf0001):
    inputs = load_inputs(spark, sf0001)
    shuffled = Inputs.from_frames({k: v.repartition(7) for k, v in inputs.as_dict().items()})
    cfg = ReportConfig()
    assert bag(spark_rows(report.funnel_report_merged(shuffled, cfg))) == bag(
        spark_rows(report.funnel_report_merged(inputs, cfg))
    )
    assert bag(spark_rows(report.funnel_report_stacked(shuffled, cfg))) == bag(
        spark_rows(report.funnel_report_stacked(inputs, cfg))
    )


def window_arguments(text: str) -> list[str]:
    """The Arguments line of every Window node of a formatted plan."""
    lines = text.splitlines()
    out = []
    for i, line in enumerate(lines):
        if line.startswith("(") and line.rstrip().endswith(") Window"):
            out.append(next(x for x in lines[i + 1:] if x.startswith("Arguments:")))
    return out


def bracket_groups(args: str) -> list[str]:
    """Top-level ``[...]`` groups of an Arguments line: a partitioned window prints
    (functions, partition spec, order), an unpartitioned one (functions, order)."""
    groups, depth, start = [], 0, 0
    for i, ch in enumerate(args):
        if ch == "[":
            if depth == 0:
                start = i + 1
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(args[start:i])
    return groups


def is_partitioned(args: str) -> bool:
    groups = bracket_groups(args)
    return len(groups) == 3 and groups[1].strip() != ""


@pytest.mark.parametrize("name", [
    "funnel_report_merged", "funnel_report_stacked", "enriched_subscriptions_stacked",
    "contract_record_sequence", "couponed_invoice_sequence", "contract_plan_changes",
])
def test_windows_are_partitioned(spark, sf0001, name):
    # A window without a partition spec runs on a single task over all its rows.
    for args in window_arguments(plan_text(getattr(jobs, name)(spark, sf0001))):
        assert is_partitioned(args), f"{name} plans an unpartitioned window: {args[:200]}"


def test_unpartitioned_windows_are_detected(spark):
    df = spark.range(10).withColumn("n", F.row_number().over(Window.orderBy("id")))
    by_group = spark.range(10).withColumn("n", F.row_number().over(Window.partitionBy(F.col("id") % 3).orderBy("id")))
    assert not any(is_partitioned(a) for a in window_arguments(plan_text(df)))
    assert all(is_partitioned(a) for a in window_arguments(plan_text(by_group)))

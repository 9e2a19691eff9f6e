"""Report guards, restatement diffs and identity clusters against brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from subfunnel import jobs, schema as sc
from subfunnel.config import ReportConfig
from subfunnel.plans import identity, report, summaries
from subfunnel.sources.tables import load_inputs

CFG = ReportConfig()


def test_consistency_check_passes_the_report_and_flags_broken_rows(spark, sf001):
    merged = report.funnel_report_merged(load_inputs(spark, sf001), CFG)
    assert summaries.report_consistency_check(merged).count() == 0
    # Made-up broken rows: a repeated key, first above total, annual above its parent
    # and a prior-year measure on a current row.
    first = merged.where((F.col("period") == "Current Year") & (F.col("total_subs") > 0)).orderBy(*sc.REPORT_KEYS).first()
    row = spark.createDataFrame([first], merged.schema)
    broken = (
        row.unionByName(row)
        .unionByName(row.withColumn("calendar_date", F.lit(dt.date(1990, 1, 1))).withColumn("first_subs", F.lit(99).cast("long")))
        .unionByName(row.withColumn("calendar_date", F.lit(dt.date(1990, 1, 2))).withColumn("total_subs_annual", F.lit(99).cast("long"))
                     .withColumn("total_subs", F.lit(1).cast("long")).withColumn("first_subs", F.lit(None).cast("long"))
                     .withColumn("return_subs", F.lit(None).cast("long")).withColumn("first_subs_annual", F.lit(None).cast("long"))
                     .withColumn("return_subs_annual", F.lit(None).cast("long")))
        .unionByName(row.withColumn("calendar_date", F.lit(dt.date(1990, 1, 3))).withColumn("sessions_ly", F.lit(5).cast("long")))
    )
    got = sorted((r.calendar_date, r.rule) for r in summaries.report_consistency_check(broken).collect())
    day = row.first().calendar_date
    assert (day, "key_repeat") in got and got.count((day, "key_repeat")) == 2
    assert (dt.date(1990, 1, 1), "parts_over_total") in got
    assert (dt.date(1990, 1, 2), "annual_over_parent") in got
    assert (dt.date(1990, 1, 3), "period_mix") in got


def test_restatement_diff_matches_brute_force(spark, sf001):
    inputs = load_inputs(spark, sf001)
    t1, t2 = dt.date(2021, 6, 15), CFG.as_of
    r1 = report.funnel_report_merged(inputs, CFG.replace(as_of=t1))
    r2 = report.funnel_report_merged(inputs, CFG)
    got = summaries.report_restatement_diff(r1, r2, t1)

    def values(df):
        out = {}
        for r in df.where(F.col("calendar_date") < F.lit(t1 - dt.timedelta(days=1))).collect():
            d = r.asDict()
            key = tuple(d[k] for k in sc.REPORT_KEYS)
            cur = d["period"] == "Current Year"
            out[key] = tuple((d[m] if cur else d[m + "_ly"]) or 0 for m in summaries.HEADLINE)
        return out

    a, b = values(r1), values(r2)
    zero = (0,) * len(summaries.HEADLINE)
    want = {k for k in set(a) | set(b) if a.get(k, zero) != b.get(k, zero)}
    rows = got.collect()
    assert len(rows) == len(want) > 0
    for r in rows:
        d = r.asDict()
        key = tuple(d[k] for k in sc.REPORT_KEYS)
        assert key in want
        assert tuple(d[f"{m}_t1"] for m in summaries.HEADLINE) == a.get(key, zero)
        assert tuple(d[f"{m}_t2"] for m in summaries.HEADLINE) == b.get(key, zero)


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        parent[find(("u", u))] = find(("v", v))
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    return groups.values()


def test_identity_clusters_match_union_find(spark, sf001):
    inputs = load_inputs(spark, sf001)
    edges = [(r.dim_user_key, r.fullvisitorid) for r in identity.identity_edges(inputs).collect()]
    want = {}
    for nodes in _components(edges):
        users = [n for kind, n in nodes if kind == "u"]
        visitors = [n for kind, n in nodes if kind == "v"]
        for v in visitors:
            want[v] = (min(users), len(visitors), len(users))
    got = {r.fullvisitorid: (r.cluster_key, r.cluster_visitors, r.cluster_users)
           for r in jobs.visitor_identity_clusters(spark, sf001).collect()}
    assert got == want
    assert any(n > 1 for _, n, _ in want.values()) or any(u > 1 for _, _, u in want.values())


def test_identity_clusters_chain(spark):
    # A made-up chain u1 - v1 - u2 - v2 - u3 needs several rounds to settle.
    edges = spark.createDataFrame(
        [(3, "v2"), (2, "v2"), (2, "v1"), (1, "v1"), (9, "v9")], "dim_user_key long, fullvisitorid string"
    )
    got = {r.fullvisitorid: r.label for r in identity.connected_labels(edges).collect()}
    assert got == {"v1": 1, "v2": 1, "v9": 9}

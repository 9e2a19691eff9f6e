"""Row numbering within groups, including groups far larger than a partition, against
a brute-force numbering."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from subfunnel.operators import ranking


def brute(rows):
    """(key -> position) numbering rows per group by (ts desc, key desc)."""
    groups = {}
    for g, ts, key in rows:
        groups.setdefault(g, []).append((ts, key))
    out = {}
    for members in groups.values():
        for i, (_, key) in enumerate(sorted(members, reverse=True)):
            out[key] = i + 1
    return out


def numbered(spark, rows):
    df = spark.createDataFrame(rows, "g string, ts long, key long")
    out = ranking.sequence(df, "g", F.floor(F.col("ts") / 3), [F.desc("ts"), F.desc("key")], "n", newest_first=True, total="of")
    found = out.collect()
    assert all(r["of"] == sum(g == r.g for g, _, _ in rows) for r in found)
    return {r.key: r.n for r in found}


def test_one_group_holding_most_rows(spark):
    rows = [("hot", i % 7, i) for i in range(300)] + [(None, i % 3, 1000 + i) for i in range(120)]
    rows += [(f"c{i % 25}", i % 4, 2000 + i) for i in range(100)]
    assert numbered(spark, rows) == brute(rows)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5)), min_size=1, max_size=80))
def test_matches_brute_force(spark, pairs):
    rows = [(g, ts, i) for i, (g, ts) in enumerate(pairs)]
    assert numbered(spark, rows) == brute(rows)


def test_latest_flag_marks_one_row_per_group(spark):
    rows = [("a", 1, 1), ("a", 3, 2), ("a", 3, 3), (None, 9, 4), ("b", 0, 5)]
    df = spark.createDataFrame(rows, "g string, ts long, key long")
    out = ranking.latest_flag(df, "g", [F.col("ts")], "key", "top")
    assert {r.key: r.top for r in out.collect()} == {1: False, 2: False, 3: True, 4: None, 5: True}
    grouped = ranking.latest_flag(df, "g", [F.col("ts")], "key", "top", null_group_is_group=True)
    assert {r.key: r.top for r in grouped.collect()}[4] is True

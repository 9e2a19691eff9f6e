"""All stages of the corpus pipeline, one after another, on odd rows and columns."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

import corpus_pipeline
from subfunnel.llm import near_duplicates


def test_pipeline_on_odd_rows(spark):
    """The stored rows have nulls, repeated rows and repeated ids; some made-up ones and
    columns with names that the stages use themselves are added."""
    base = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    filler = " ".join(f"word{i}" for i in range(60))
    extra = [(10**9 + i, t, None, None, None) for i, t in enumerate([None, "", filler, filler, f"{filler} me@example.org"])]
    docs = docs.unionByName(spark.createDataFrame(extra, docs.select("doc_id", "text", "lang", "source", "n_chars").schema))
    for name in ("document", "mark", "statistics", "a.b"):
        docs = docs.withColumn(name, F.lit(name))
    docs.write.parquet(f"{base}/documents.parquet")
    spark.read.parquet(f"{odd}/labels.parquet").write.parquet(f"{base}/labels.parquet")

    before, stages = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        path = os.path.join(base, name)
        stage(spark, before, base).write.parquet(path)
        before = stages[name] = spark.read.parquet(path)
        if name != "tokens":
            assert before.columns == docs.columns, name
    kept = stages["near duplicates"]
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert len(ids & {10**9 + 2, 10**9 + 3, 10**9 + 4}) == 1 and not ids & {10**9, 10**9 + 1}
    groups = near_duplicates.similar_groups(kept)
    assert groups.where("component_id != doc_id").isEmpty()
    assert stages["personal data"].where(F.col("text").contains("@example.org")).isEmpty()
    assert stages["tokens"].where("not round_trip").isEmpty() and stages["tokens"].count() > 50

"""From raw documents to a tokenized training mix, in five stages.

Each stage takes the documents that the one before it wrote as Parquet. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.llm import bpe, mixing, near_duplicates, personal_data, quality
from subfunnel.llm.frames import corpus_table
from subfunnel.sources.storage import fresh_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return quality.keep_good_documents(docs, corpus_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of similar ones."""
    return near_duplicates.one_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return personal_data.mask_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents to meet each source's weight, in training order."""
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives back its text."""
    vocabulary = bpe.Vocabulary.read(bpe.default_rank_file())
    content = F.xxhash64(F.coalesce("text", F.lit("")).cast("binary"))
    coded = bpe.encode_and_decode(docs.withColumn("content", content), vocabulary, ["doc_id", "source", "content"])
    return coded.select("doc_id", "source", "tokens", (F.xxhash64("decoded") == F.col("content")).alias("round_trip"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``; what each returns is kept under
    the shared checkpoint folder."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

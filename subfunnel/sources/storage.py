"""Where jobs keep what must outlive one plan: streaming checkpoints, lineage cuts and
published report runs.

All of it lives under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
read from the running session, so every executor and a restarted driver see the same
files.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    ``spark.checkpoint.dir`` is preferred because it is stable across driver restarts;
    a folder set with ``setCheckpointDir`` is used otherwise (Spark adds a per-context
    subfolder to it, so its parent is taken).

    Raises:
        RuntimeError: when the session names none; jobs that cut lineage or keep
            streaming state need a folder every executor can reach.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        root = posixpath.dirname(current.rstrip("/")) if current else None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return posixpath.join(shared_root(spark), "subfunnel", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return shared_path(spark, *parts, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df``, computed once and stored in the shared checkpoint folder.

    Later steps read the stored rows, also after executors were lost.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_path(df.sparkSession, "lineage"))
    return df.checkpoint()


def stored(df: DataFrame, *parts: str) -> DataFrame:
    """``df``, computed once and kept as Parquet in a new folder under the shared checkpoint
    folder. Takes far less room than :func:`cut_lineage` for a large table that is read
    several times, as a model's training does."""
    path = fresh_path(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

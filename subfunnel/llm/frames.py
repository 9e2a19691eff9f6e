"""Reading corpus tables and running a function over every text of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subfunnel.llm import words

#: Turns some texts into named columns of as many values.
TextFunction = Callable[[pa.Array], Mapping[str, np.ndarray | list | pa.Array]]


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table stored as ``<folder>/<name>.parquet``, a file or a folder of files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of df has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def group_key(column: str) -> Column:
    """A string for grouping and joining that is never null and keeps null apart."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("null"))


def with_row_mark(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a ``mark`` to find a row again, also where ids repeat or
    are null. Rows with equal id and text share it."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("mark"))


def sample_texts(rows: DataFrame, most: int, group: str | None = None) -> DataFrame:
    """About ``most`` distinct texts, of each value of ``group`` if given, chosen by a hash:
    ``text``, the group and ``draw``, the hash, which gives them a lasting order. Copies of a
    text count once, however many rows they hold. Rows where either is null are left out."""
    by = [group] if group else []
    draw = F.xxhash64("text", F.lit(11))
    known = rows.select(*by, "text").dropna()
    sizes = known.groupBy(*by).agg(F.approx_count_distinct("text", 0.02).alias("n_texts"))
    drawn = known.withColumn("draw", draw)
    # One row for each group, for whose values a model holds far more on the driver.
    drawn = drawn.join(F.broadcast(sizes), by) if by else drawn.withColumn("n_texts", sizes.scalar())
    drawn = drawn.where(F.pmod("draw", F.lit(1 << 30)) * F.col("n_texts") < most * (1 << 30))
    return drawn.groupBy(*by, "draw").agg(F.first("text").alias("text"))


def with_text_results(
    docs: DataFrame, keep: list[str], into: str, fields: str, setup: Callable[[], TextFunction],
    most: int = words.CHUNK_BYTES,
) -> DataFrame:
    """The ``keep`` columns of every document and a struct column ``into`` computed from
    its whole ``text``.

    ``setup`` runs once per partition and returns the function to apply; ``fields`` gives
    the struct's fields as a DDL string. Texts are handled ``most`` bytes at a time
    (or one longer text), so memory doesn't follow the size of a partition.
    """
    result = T.StructType.fromDDL(fields)
    schema = T.StructType([*docs.select(*keep).schema.fields, T.StructField(into, result)])
    names = result.names
    from pyspark.sql.pandas.types import to_arrow_type

    kinds = [to_arrow_type(f.dataType) for f in result.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = setup()
        for batch in words.chunks(batches, len(keep), most):
            found = apply(batch.column(len(keep)))
            values = [pa.array(found[n], k) if not isinstance(found[n], pa.Array) else found[n].cast(k)
                      for n, k in zip(names, kinds, strict=True)]
            columns = [*batch.columns[: len(keep)], pa.StructArray.from_arrays(values, names)]
            yield pa.RecordBatch.from_arrays(columns, [*keep, into])

    text = docs["text"].alias(free_name(docs, "text_to_read"))
    return docs.select(*keep, text).mapInArrow(run, schema)


def text_results(text: Column, fields: str, setup: Callable[[], TextFunction], most: int = words.CHUNK_BYTES) -> Column:
    """As :func:`with_text_results`, as a column: only the text is handed to Python, while
    the other columns of a row wait in Spark."""
    result = T.StructType.fromDDL(fields)
    from pyspark.sql.pandas.types import to_arrow_type

    kinds = [to_arrow_type(f.dataType) for f in result.fields]

    @F.arrow_udf(result)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = setup()
        for texts in batches:
            parts = [pa.StructArray.from_arrays([pa.array([], k) for k in kinds], result.names)]
            for part in words.chunks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), 0, most):
                found = apply(part.column(0))
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(found[n], k) for n, k in zip(result.names, kinds, strict=True)], result.names))
            yield pa.concat_arrays(parts)

    # Else Spark runs it once more, in a second worker, for a filter on its result.
    return run.asNondeterministic()(text)

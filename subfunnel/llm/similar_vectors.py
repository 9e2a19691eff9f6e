"""Vectors with a cosine of 0.95 or more, found by lattice hashing.

Each of several tables projects a vector onto random directions and decodes the result to
the nearest points of the E8 lattice. Vectors that share a lattice cell, or one of the
neighbouring cells that either probes, are compared. That connects the vectors of a
component; then all vectors of a component are compared with each other, so every link
inside it counts.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.llm.blocks import map_groups, pair_blocks, plain
from subfunnel.llm.frames import corpus_table
from subfunnel.operators.components import connected_components
from subfunnel.sources.storage import cut_lineage

LEAST_COSINE = 0.95
#: More tables miss fewer pairs. With six, about 2 in 1000 isolated pairs with a cosine of
#: just ``LEAST_COSINE`` share no cell, and fewer of the closer ones.
TABLES = 6
#: Lattice points that make up a cell, of eight directions each.
_POINTS = 2
#: Cells per unit length of a vector; finer cells mean fewer comparisons.
_SCALE = 2.0
#: Neighbouring cells that a vector also looks into, nearest first.
_PROBES = 3
#: Vectors that one task compares with each other.
_BLOCK = 3000

#: The 240 shortest lattice vectors: steps to the neighbouring cells.
_STEPS = np.array(
    [[a if k == i else b if k == j else 0 for k in range(8)]
     for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    + [signs for signs in itertools.product((0.5, -0.5), repeat=8) if np.prod(signs) > 0])


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points whose coordinates have an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    error = (x - point)[odd]
    worst = np.abs(error).argmax(axis=1)
    point[odd, worst] += np.where(error[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point to each row: all integers or all halves, with an even sum."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def lattice_cells(vectors: np.ndarray) -> np.ndarray:
    """Ids of the cells of each unit vector, a row each: in every table its own cell and
    the nearest neighbouring ones."""
    size, width = vectors.shape[1], 8 * _POINTS
    random = np.random.default_rng(size)
    cells = []
    for _ in range(TABLES):
        # Scaled so that the distance of two vectors is kept on average, whatever their size.
        directions = random.standard_normal((size, width)) / math.sqrt(width)
        if size >= width:
            directions = np.linalg.qr(directions)[0] * math.sqrt(size / width)
        at = vectors @ directions * _SCALE + random.random(width)
        point = np.hstack([nearest_lattice_point(at[:, k : k + 8]) for k in range(0, width, 8)])
        # The further a vector leans towards a step, the nearer that neighbour is.
        leaning = np.hstack([(at - point)[:, k : k + 8] @ _STEPS.T for k in range(0, width, 8)])
        best = np.argpartition(-leaning, _PROBES, axis=1)[:, :_PROBES]
        steps = np.kron(np.eye(_POINTS), _STEPS)
        name = random.integers(1, 1 << 62, width)
        own = (2 * point).astype(np.int64) @ name
        cells += [own, *((own[:, None] + (2 * steps[best]).astype(np.int64) @ name).T)]
    return np.stack(cells, axis=1)


def _unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content, column = batch.column(0).to_numpy(), batch.column(1)
        sizes = np.diff(column.offsets.to_numpy())
        for size in np.unique(sizes):
            some = np.flatnonzero(sizes == size)
            for at in range(0, len(some), 2000):
                rows = some[at : at + 2000]
                cells = lattice_cells(_unit_vectors(column.take(pa.array(rows))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(content[rows], cells.shape[1])), pa.array(cells.ravel())], ["content", "cell"])


def _near(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contents and their blocks, and which pairs are similar; between two blocks, only
    pairs across count."""
    content, side = block.column("content").to_numpy(), block.column("block").to_numpy()
    vectors = _unit_vectors(plain(block.column("embedding")))
    near = vectors @ vectors.T >= LEAST_COSINE
    if side.min() != side.max():
        near &= side[:, None] != side
    np.fill_diagonal(near, False)
    return content, side, near


def _connect(block: pa.Table) -> pa.Table:
    """Links that connect all similar vectors of a cell, at most one for each."""
    content, _, near = _near(block)
    linked = near.any(axis=1)
    content, near = content[linked], near[linked][:, linked]
    label = np.arange(len(content))
    while len(label):
        smaller = np.minimum(label, np.where(near, label, len(label)).min(axis=1))
        smaller = smaller[smaller]
        if (smaller == label).all():
            break
        label = smaller
    return pa.table({"one": content, "other": content[label]})


def _count(block: pa.Table) -> pa.Table:
    content, _, near = _near(block)
    return pa.table({"content": content, "links": near @ block.column("copies").to_numpy()})


def similar_vector_groups(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    ``n_links`` counts other rows with a cosine of at least ``LEAST_COSINE``, copies
    included; ``component_id`` is the smallest id reachable over such links. Vectors that
    are null, zero or empty, or hold a null, NaN or infinite component, and vectors of
    different length, have no links.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "embedding", F.when(usable, F.xxhash64("embedding")).alias("content"))
    distinct = cut_lineage(rows.where("content is not null").groupBy("content").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))

    cells = distinct.select("content", "embedding").mapInArrow(_hash, "content long, cell long").distinct()
    shared = cells.groupBy("cell").agg(F.count("*").alias("members")).where("members > 1").select("cell")
    met = pair_blocks(cells.join(shared, "cell").withColumn("weight", F.lit(1)), "cell", "content", "weight", _BLOCK)
    embedded = distinct.select("content", "embedding", "copies")
    links = map_groups(met.join(embedded, "content"), ["cell", "low", "high"], _connect, "one long, other long")

    groups = cut_lineage(connected_components(links))
    members = pair_blocks(
        groups.select(F.col("node").alias("content"), "component", F.lit(1).alias("weight")),
        "component", "content", "weight", _BLOCK)
    counted = map_groups(
        members.join(embedded, "content"), ["component", "low", "high"], _count, "content long, links long")
    counted = counted.groupBy("content").agg(F.sum("links").alias("links"))

    known = distinct.select("content", "first_id", "copies").join(
        groups.withColumnRenamed("node", "content"), "content", "left").withColumn(
        "component", F.coalesce("component", "content"))
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = known.join(smallest, "component").join(counted, "content", "left").select(
        "content", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "content").join(known, "content", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar vectors that each stored embedding belongs to."""
    return similar_vector_groups(corpus_table(spark, folder, "embeddings"))

"""Documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates pass prefix filters under several orders of all shingles:

1. By hash. Two similar sets share more than ``g`` of their first shingles, where ``g``
   grows with the prefix. Only these prefixes are shuffled.
2. By rarity in the corpus, among the prefix shingles. Having more than ``g`` in common,
   the two still share one when each drops its ``g`` most frequent ones. So passages and
   licence lines that thousands of documents share make no candidates.
3. By rarity within a cluster of candidates, over whole sets, where texts are compared.

A pair has to share a prefix shingle under each order, and is then compared exactly. The
filters lose no pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subfunnel.llm import words
from subfunnel.llm.blocks import map_groups, pair_blocks
from subfunnel.llm.frames import corpus_table, free_name, with_row_mark
from subfunnel.operators.components import connected_components
from subfunnel.sources.storage import cut_lineage

SHINGLE_WORDS = 5
#: Similarity in percent.
LEAST_SIMILAR = 80
#: Shingles, in percent of a set, that its first prefix holds beyond the least.
SPARE = 8
#: Shingles that one task compares at most, but for a longer single text.
BLOCK_SHINGLES = 1_500_000


def shingle_sets(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, sorted by text and then hash, and where each
    text's begin (and the last end). A text shorter than a shingle is one shingle."""
    at, hashes = found.windows(SHINGLE_WORDS)
    text = found.text[at]
    short = np.flatnonzero((found.count > 0) & (found.count < SHINGLE_WORDS))
    hashes = np.concatenate([hashes, found.sequences()[short]])
    text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[fresh], np.searchsorted(text[fresh], np.arange(len(found.count) + 1))


def _least_overlap(size: np.ndarray) -> np.ndarray:
    """Shingles that a set of this size shares with any similar set, at least."""
    return -(-LEAST_SIMILAR * size // 100)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, hash of the word sequence (null without words) and size of the set."""
    for batch in words.chunks(batches, 1):
        found = words.split(batch.column(1), lower=True)
        _, bounds = shingle_sets(found)
        content = pa.array(found.sequences().view(np.int64), mask=found.count == 0)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), content, pa.array(np.diff(bounds))], ["doc_id", "mark", "content", "n_shingles"])


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first shingles by hash of every distinct text in the partition."""
    seen = np.zeros(0, np.uint64)
    for batch in words.chunks(batches, 0):
        found = words.split(batch.column(0), lower=True)
        hashes, bounds = shingle_sets(found)
        content, size = found.sequences(), np.diff(bounds)
        first = np.zeros(len(content), bool)
        first[np.unique(content, return_index=True)[1]] = True
        first &= ~np.isin(content, seen)
        seen = np.concatenate([seen, content[first]])
        length = np.where(first & (size > 0), size - _least_overlap(size) + 1 + SPARE * size // 100, 0)
        length = np.minimum(length, size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words.gather(hashes, bounds[:-1], length).view(np.int64)),
             pa.array(np.repeat(content, length).view(np.int64)), pa.array(np.repeat(size, length).astype(np.int32))],
            ["shingle", "content", "size"])


def candidate_clusters(docs: DataFrame) -> DataFrame:
    """Texts that may be similar to another: ``content`` (hash of the word sequence) and
    ``cluster``. Similar texts are in one cluster."""
    prefixes = docs.select("text").mapInArrow(_prefixes, "shingle long, content long, size int")
    frequent = prefixes.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = prefixes.join(frequent, "shingle").distinct()  # copies in several partitions
    # A similar set may be smaller by a fifth, and so is the surplus that both share.
    spare = F.floor(F.col("size") * (SPARE * LEAST_SIMILAR) / 10000)
    by_rarity = Window.partitionBy("content").orderBy(F.desc("holders"), "shingle")
    rare = cut_lineage(
        shared.withColumn("place", F.row_number().over(by_rarity)).where(F.col("place") > spare).select("shingle", "content"))
    first = rare.groupBy("shingle").agg(F.min("content").alias("first"), F.max("content").alias("last")).where("first < last")
    links = rare.join(first, "shingle").select("content", "first").distinct()
    return connected_components(links).select(F.col("node").alias("content"), F.col("component").alias("cluster"))


def _compare(sets: list[np.ndarray], side: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links between similar sets that connect all that are similar, directly or through
    others. If the sets come from two sides, only pairs across are compared."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    _, shingle, holders = np.unique(values, return_inverse=True, return_counts=True)
    del values
    owner = np.repeat(np.arange(len(sets)), sizes)
    starts = np.cumsum(sizes) - sizes
    rarity = np.lexsort((shingle, holders[shingle], owner))
    place = np.arange(len(rarity)) - np.repeat(starts, sizes)
    prefix = rarity[place < np.repeat(sizes - _least_overlap(sizes) + 1, sizes)]
    prefix = prefix[holders[shingle[prefix]] > 1]
    order = np.argsort(shingle[prefix], kind="stable")
    by_shingle = owner[prefix][order]
    edge = np.searchsorted(shingle[prefix][order], np.arange(len(holders) + 1))
    own = np.searchsorted(owner[prefix], np.arange(len(sets) + 1))

    group = np.arange(len(sets))
    waiting = np.ones(len(sets), bool)
    inside = np.zeros(len(holders), bool)
    two_sides = len(np.unique(side)) > 1
    queue: list[int] = []
    for seed in range(len(sets)):
        queue.append(seed)
        while queue:
            i = queue.pop()
            if not waiting[i]:
                continue
            waiting[i] = False
            mine = shingle[prefix[own[i] : own[i + 1]]]
            others = np.unique(words.gather(by_shingle, edge[mine], edge[mine + 1] - edge[mine]))
            # Sets already in the same group, or compared before, need no comparison.
            others = others[waiting[others] & (group[others] != group[i])]
            if two_sides:
                others = others[side[others] != side[i]]
            low, high = LEAST_SIMILAR * sizes[i], LEAST_SIMILAR * sizes[others]
            others = others[(100 * sizes[others] >= low) & (100 * sizes[i] >= high)]
            if not len(others):
                continue
            members = shingle[starts[i] : starts[i] + sizes[i]]
            inside[members] = True
            hits = inside[words.gather(shingle, starts[others], sizes[others])]
            common = np.add.reduceat(hits, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            inside[members] = False
            similar = others[100 * common >= LEAST_SIMILAR * (sizes[i] + sizes[others] - common)]
            for j in similar.tolist():
                yield i, j
                group[group == group[j]] = group[i]
            queue.extend(similar.tolist())


def _link_block(block: pa.Table) -> pa.Table:
    sets: dict[int, tuple[np.ndarray, int]] = {}
    # Few texts at a time, as their words take far more memory than the sets that stay.
    for part in words.chunks(iter(block.select(["text", "content", "block"]).to_batches()), 0):
        found = words.split(part.column(0), lower=True)
        hashes, bounds = shingle_sets(found)
        # Rows may repeat an id, so some texts are not those that were asked for.
        content = found.sequences().view(np.int64)
        for i in np.flatnonzero(content == part.column(1).to_numpy()).tolist():
            sets.setdefault(int(content[i]), (hashes[bounds[i] : bounds[i + 1]], part.column(2)[i].as_py()))
    content = np.array(sorted(sets), np.int64)
    chosen = [sets[c] for c in content.tolist()]
    links = list(_compare([s for s, _ in chosen], np.array([side for _, side in chosen]))) if chosen else []
    links = content[np.array(links, np.int64).reshape(-1, 2)]
    return pa.table({"one": links[:, 0], "other": links[:, 1]})


def _groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``mark``, ``n_shingles``, ``similar`` (equal within a group) and
    ``component_id`` of every row."""
    stored = with_row_mark(docs)
    known = cut_lineage(stored.mapInArrow(
        _describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, mark long, content long, n_shingles long"))
    texts = known.where("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("first_id"), F.min("mark").alias("mark"), F.max("n_shingles").alias("n_shingles"))

    clusters = cut_lineage(candidate_clusters(docs).join(texts, "content"))
    placed = pair_blocks(clusters, "cluster", "content", "n_shingles", BLOCK_SHINGLES)
    tasks = stored.join(placed, "mark").select("cluster", "low", "high", "block", "content", "text")
    links = map_groups(tasks, ["cluster", "low", "high"], _link_block, "one long, other long")

    groups = connected_components(links)
    grouped = texts.join(groups, F.col("content") == F.col("node"), "left").select(
        "content", "first_id", F.coalesce("component", "content").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = grouped.join(smallest, "component").select("content", "component", "component_id")
    return known.join(ids, "content", "left").select(
        "doc_id", "mark", "n_shingles", F.coalesce("component", "mark").alias("similar"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Words are runs of characters other than space and U+0009 to U+000D, with A-Z in lower
    case. ``component_id`` is the smallest id that similar documents lead to, the
    document's own included. A document without words has no shingle and stands alone.
    """
    return _groups(docs).select("doc_id", "n_shingles", "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group, the row with the smallest id
    stays, with its columns as they are. Texts without words stay, but once for each id."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "mark"))["mark"]
    stays = _groups(docs).groupBy("similar").agg(first.alias("mark")).select("mark")
    mark = free_name(docs, "mark")
    marked = docs.withColumn(mark, F.xxhash64("doc_id", "text"))
    return marked.join(stays.withColumnRenamed("mark", mark), mark, "left_semi").dropDuplicates([mark]).drop(mark)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_groups(corpus_table(spark, folder, "documents"))

"""Passages of 35 words or more that also stand elsewhere in the corpus.

Texts are parsed into factors of reference blocks, a relative Lempel-Ziv parse:

1. Every text is cut into blocks where the smallest hash of the eight-word runs in a
   sliding 35-word window (the anchor) changes place, so equal passages are cut at equal
   places. Blocks are indexed by their anchor. Where all blocks with an anchor are equal,
   each is one factor and is repeated as a whole.
2. Where they differ, the most frequent one is the reference block. Every other block is matched
   with it from the anchor outwards, as far as the words agree. This longest factor is
   repeated, in the block and in the reference, if it has 35 words or more.
3. Windows that cross a factor's boundary aren't in the reference. They are counted over
   the corpus, so passages that only other blocks share are found too.

An anchor's blocks meet its reference one by one, so work grows with the number of blocks.
Blocks, windows and texts are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.llm import words
from subfunnel.llm.frames import corpus_table, with_row_mark
from subfunnel.sources.storage import cut_lineage

WINDOW_WORDS = 35
_ANCHOR_WORDS = 8
#: Words that a window has besides its anchor, so the most on either side of it.
_BESIDE = WINDOW_WORDS - _ANCHOR_WORDS
#: Blocks handed over at once, so that a very long text needs little memory.
_BLOCKS = 1 << 14
#: Blocks with the same anchor that one task compares with their reference, about.
_SHARE = 10_000


def _digest(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def _anchors(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, and the word where its anchor starts: the run of eight
    words with the smallest hash, the first of equal ones."""
    at = found.starts(WINDOW_WORDS)
    if not len(at):
        return at, at
    start = np.arange(len(found.hash) - _ANCHOR_WORDS + 1)
    runs = words.ranges_hash(found.hash, start, start + _ANCHOR_WORDS)
    position = (1 << 28) - 1
    least = (runs & np.uint64(~position & (1 << 64) - 1)) | start.astype(np.uint64)
    span, within = 1, WINDOW_WORDS - _ANCHOR_WORDS + 1
    while 2 * span <= within:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[at], least[at + within - span])
    return at, (least & np.uint64(position)).astype(np.int64)


class Blocks(NamedTuple):
    """The blocks of some texts: first word, number of windows, word where the anchor
    starts, the anchor's hash, the hash of all words, and the text."""

    start: np.ndarray
    size: np.ndarray
    place: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    text: np.ndarray

    def where(self, chosen: np.ndarray) -> Blocks:
        return Blocks(*(column[chosen] for column in self))


def _blocks(found: words.Words) -> Blocks:
    at, anchor = _anchors(found)
    fresh = np.ones(len(at), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(fresh)
    size = np.diff(np.append(first, len(at)))
    start, place = at[first], anchor[first]
    content = words.ranges_hash(found.hash, start, start + size - 1 + WINDOW_WORDS)
    return Blocks(start, size, place, words.ranges_hash(found.hash, place, place + _ANCHOR_WORDS), content, found.text[start])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Id, hash of the word sequence, number of words and digest of the joined words."""
    for batch in words.chunks(batches, 1):
        found = words.split(batch.column(1))
        data = found.data.tobytes()
        bounds = found.bounds.tolist()
        digests = [_digest(b" ".join(data[a:b].split())) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(found.sequences().view(np.int64)), pa.array(found.count), pa.array(digests)],
            ["doc_id", "mark", "content", "n_words", "all_sha256"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchor and hash of the blocks in the partition's distinct texts, and how often each
    stands in its text: once each, so a text that repeats itself adds few rows."""
    seen = np.zeros(0, np.uint64)
    for batch in words.chunks(batches, 0):
        found = words.split(batch.column(0))
        content = found.sequences()
        first = np.zeros(len(content), bool)
        first[np.unique(content, return_index=True)[1]] = True
        first &= ~np.isin(content, seen)
        seen = np.concatenate([seen, content[first]])
        blocks = _blocks(found)
        _, _, _, anchor, block, text = blocks.where(first[blocks.text])
        key = words.mix(anchor ^ words.mix(block ^ words.mix(text.astype(np.uint64) + np.uint64(1))))
        _, one, places = np.unique(key, return_index=True, return_counts=True)
        columns = [c.view(np.int64) for c in (anchor[one], block[one], content[text[one]])]
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, columns), pa.array(places.astype(np.int64))], ["anchor", "block", "content", "places"])


def _in_text(text: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Keys that tell equal values of different texts apart."""
    return words.mix(values ^ words.mix(text.astype(np.uint64) + np.uint64(1)))


def _owners(lists: pa.ListArray) -> np.ndarray:
    """Index of the row that each element of the lists belongs to."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy())


def _listed(blocks: Blocks, anchors: pa.ListArray) -> np.ndarray:
    """Which blocks have an anchor that is in the list of their text."""
    listed = anchors.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    return np.isin(_in_text(blocks.text, blocks.anchor), _in_text(_owners(anchors), listed))


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, words.Words]]:
    """Texts that have the content asked for; rows may repeat an id with another text."""
    for batch in words.chunks(batches):
        found = words.split(batch.column("text"))
        right = found.sequences().view(np.int64) == batch.column("content").to_numpy()
        if not right.all():
            batch = batch.filter(pa.array(right))
            found = words.split(batch.column("text"))
        yield batch, found


def _listed_values(text: np.ndarray, values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """What each value stands for in its text's list of (value, meaning); 0 if absent."""
    listed, meaning = (field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten())
    key = _in_text(_owners(lists), listed.view(np.uint64))
    order = np.argsort(key)
    key, meaning = np.append(key[order], np.uint64(0)), np.append(meaning[order], 0)
    mine = _in_text(text, values)
    place = np.searchsorted(key[:-1], mine)
    return np.where(key[place] == mine, meaning[place], 0)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks whose anchor also has other blocks. ``around`` has the hashes of the
    words on both sides of the anchor, 0 beyond the block. A window is named by the number
    of its words before the anchor, from ``least`` to ``most``. Frequent anchors are dealt
    into several parts."""
    beside = np.r_[-_BESIDE:0, _ANCHOR_WORDS:WINDOW_WORDS]
    for batch, found in _wanted(batches):
        every = _blocks(found)
        parts = _listed_values(every.text, every.anchor, batch.column("partly"))
        every, parts = every.where(parts > 0), parts[parts > 0]
        contents = batch.column("content").to_numpy()
        for k in range(0, len(every.start), _BLOCKS):
            blocks = every.where(slice(k, k + _BLOCKS))
            word = blocks.place[:, None] + beside
            end = blocks.start + blocks.size - 1 + WINDOW_WORDS
            inside = (word >= blocks.start[:, None]) & (word < end[:, None])
            around = np.where(inside, found.hash[np.where(inside, word, 0)], np.uint64(0))
            most = blocks.place - blocks.start
            part = contents[blocks.text] % parts[k : k + _BLOCKS]
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks.anchor.view(np.int64)), pa.array(blocks.content.view(np.int64)), pa.array(contents[blocks.text]),
                 pa.array((most - blocks.size + 1).astype(np.int32)), pa.array(most.astype(np.int32)), _lists(around.view(np.int64)), pa.array(part)],
                ["anchor", "block", "content", "least", "most", "around", "part"])


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())


def _factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longest factor that each block shares with its reference block, as the set of
    windows (bits) that lie in it, and hashes of the block's other windows. A reference
    block is repeated as a whole if it stands at several places."""
    before = np.arange(_BESIDE + 1)
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        anchor, block, reference = (batch.column(c).to_numpy() for c in ("anchor", "block", "reference"))
        own, other = (batch.column(c).flatten().to_numpy().view(np.uint64).reshape(n, -1) for c in ("around", "reference_around"))
        same = own == other
        left = np.logical_and.accumulate(same[:, :_BESIDE][:, ::-1], axis=1).sum(axis=1)[:, None]
        right = np.logical_and.accumulate(same[:, _BESIDE:], axis=1).sum(axis=1)[:, None]
        is_reference = block == reference
        here = (before >= batch.column("least").to_numpy()[:, None]) & (before <= batch.column("most").to_numpy()[:, None])
        here &= ~is_reference[:, None]
        factor = here & (before <= left) & (_BESIDE - before <= right)
        row, crossing = np.nonzero(here & ~factor)
        at = row * own.shape[1] + _BESIDE - crossing
        window = words.ranges_hash(own.ravel(), at, at + _BESIDE)
        window = words.mix(window ^ words.mix(anchor.view(np.uint64)[row] + crossing.astype(np.uint64)))
        others = pa.StructArray.from_arrays([pa.array(window.view(np.int64)), pa.array(1 << crossing)], ["window", "bits"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("anchor"), batch.column("block"), batch.column("content"), pa.array(is_reference),
             pa.array(np.where(is_reference & (batch.column("places").to_numpy() > 1), -1, (factor << before).sum(axis=1))),
             pa.ListArray.from_arrays(np.searchsorted(row, np.arange(n + 1)).astype(np.int32), others)],
            ["anchor", "block", "content", "is_reference", "bits", "others"])


def _repeated_parts(surroundings: DataFrame) -> DataFrame:
    """``content`` and ``parts``: for each text, its blocks that are repeated in part and
    the windows (bits) that are."""
    different = surroundings.groupBy("anchor", "block").agg(
        F.count("*").alias("places"), F.first("around").alias("around"), F.max("part").alias("last"))
    reference = different.groupBy("anchor").agg(
        F.max(F.struct("places", "block", "around")).alias("of"), F.max("last").alias("last")).select(
        "anchor", "of.places", F.col("of.block").alias("reference"), F.col("of.around").alias("reference_around"),
        F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("part"))
    factors = cut_lineage(surroundings.join(reference, ["anchor", "part"]).mapInArrow(
        _factors, "anchor long, block long, content long, is_reference boolean, bits long, others array<struct<window:long,bits:long>>"))

    # What others share with a reference block is repeated there as well.
    shared = factors.where("not is_reference").groupBy("anchor").agg(F.bit_or("bits").alias("bits"))
    in_reference = factors.where("is_reference and bits = 0").drop("bits").join(shared, "anchor")
    crossing = factors.select("content", "block", F.inline("others"))
    twice = crossing.groupBy("window").agg(F.count("*").alias("places")).where("places > 1").select("window")
    found = [df.select("content", "block", "bits").where("bits != 0")
             for df in (factors, in_reference, crossing.join(twice, "window"))]
    parts = found[0].union(found[1]).union(found[2]).groupBy("content", "block").agg(F.bit_or("bits").alias("bits"))
    return parts.groupBy("content").agg(F.collect_list(F.struct("block", "bits")).alias("parts"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of repeated words of each text, and the digest of the others."""
    for batch, found in _wanted(batches):
        at = found.starts(WINDOW_WORDS)
        blocks = _blocks(found)
        bits = np.where(_listed(blocks, batch.column("wholly")), -1, _listed_values(blocks.text, blocks.content, batch.column("parts")))
        repeated = (np.repeat(bits, blocks.size) >> (np.repeat(blocks.place, blocks.size) - at)) & 1 == 1
        change = np.bincount(at[repeated], minlength=len(found.hash) + 1)
        change = change - np.bincount(at[repeated] + WINDOW_WORDS, minlength=len(found.hash) + 1)
        kept = np.cumsum(change)[:-1] == 0
        data, start, end, first = found.data.tobytes(), found.start, found.end, found.first
        digests = []
        for a, b in zip(first[:-1], first[1:], strict=True):
            mine = np.flatnonzero(kept[a:b]) + a
            digests.append(_digest(b" ".join([data[s:e] for s, e in zip(start[mine].tolist(), end[mine].tolist(), strict=True)])))
        removed = found.count - np.diff(np.append(0, np.cumsum(kept))[first])
        yield pa.RecordBatch.from_arrays(
            [batch.column("content"), pa.array(removed.astype(np.int64)), pa.array(digests, pa.string())],
            ["content", "n_removed", "kept_sha256"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` (of the words that stay,
    joined by spaces) of every document.

    Removes every word of a 35-word window that also starts at another place, in this
    document or another; no copy is spared. Words are runs of characters other than space
    and U+0009 to U+000D. Shorter, empty and null texts stay as they are. Rows that repeat
    an id are documents of their own.
    """
    stored = with_row_mark(docs)
    known = cut_lineage(stored.mapInArrow(
        _describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, mark long, content long, n_words long, all_sha256 string"))
    texts = known.where(F.col("n_words") >= WINDOW_WORDS).groupBy("content").agg(
        F.min("mark").alias("mark"), F.count("*").alias("copies"))

    blocks = docs.select("text").mapInArrow(_index, "anchor long, block long, content long, places long")
    index = blocks.groupBy("anchor").agg(
        F.sum("places").alias("everywhere"), (F.min("block") == F.max("block")).alias("equal")).where("everywhere > 1")
    share = F.ceil(F.col("everywhere") / _SHARE)
    found = blocks.join(index, "anchor").groupBy("content").agg(
        F.collect_set(F.when(F.col("equal"), F.col("anchor"))).alias("wholly"),
        F.collect_set(F.when(~F.col("equal"), F.struct("anchor", share.alias("parts")))).alias("partly"))
    found = cut_lineage(found.join(texts, "content"))

    partly = stored.join(found.where(F.size("partly") > 0), "mark").select("text", "content", "partly")
    repeated = _repeated_parts(cut_lineage(partly.mapInArrow(
        _surroundings, "anchor long, block long, content long, least int, most int, around array<long>, part long")))

    # All words of a text with an exact copy are repeated.
    single = found.where("copies = 1").select("content", "mark", "wholly").join(repeated, "content", "left")
    changed = stored.join(single, "mark").select("text", "content", "wholly", "parts") \
        .mapInArrow(_remove, "content long, n_removed long, kept_sha256 string")
    copied = texts.where("copies > 1").select("content", F.lit(None).cast("long").alias("n_removed"), F.lit(_digest(b"")).alias("kept_sha256"))
    results = changed.dropDuplicates(["content"]).union(copied).withColumn("hit", F.lit(True))
    return known.join(results, "content", "left").select(
        "doc_id", "n_words",
        F.when(F.col("hit"), F.coalesce("n_removed", "n_words")).otherwise(0).alias("n_removed"),
        F.coalesce("kept_sha256", "all_sha256").alias("kept_sha256"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once repeated passages are removed."""
    return without_repeats(corpus_table(spark, folder, "documents"))

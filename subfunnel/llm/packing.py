"""Packing documents into training sequences of a fixed length, with little left empty.

The plan is made over numbers of pieces, not over pieces: how many have each length is a
short table, whatever the corpus size. Best fit then fills all sequences with equal space
left in one step. The plan says where the pieces of each length go by their rank, and
ranks are given in Spark.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subfunnel.llm import words
from subfunnel.llm.frames import corpus_table
from subfunnel.llm.word_results import (
    TEXT_BYTES, Lists, WordResults, byte_level_tokenizer, default_tokenizer_file, sums,
)
from subfunnel.llm.words import gather
from subfunnel.sources.storage import fresh_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Parts into which the pieces of one length are dealt for ranking.
SHARES = 1024


@dataclass(frozen=True)
class Slots:
    """Where ``count`` pieces of one length go, from rank ``rank`` on: ``each`` pieces, side
    by side from ``offset``, into each sequence from ``sequence`` on."""

    length: int
    rank: int
    count: int
    each: int
    sequence: int
    offset: int


def plan(histogram: dict[int, int], size: int) -> list[Slots]:
    """Best fit, longest pieces first, for ``histogram[length]`` pieces of each length.

    Sequences that are alike, having the same space left and following one another, are
    filled together. After each step less than half of their space is left, so the plan's
    size depends on ``size`` alone.
    """
    slots: list[Slots] = []
    open_runs: list[tuple[int, int, int]] = []  # space left, first sequence, sequences; sorted
    sequences = 0
    for length, pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < pieces:
            at = bisect_left(open_runs, (length,))
            if at == len(open_runs):
                run = (size, sequences, -(-(pieces - rank) // (size // length)))
                sequences += run[2]
            else:
                run = open_runs.pop(at)
            space, first, count = run
            fits, waiting = space // length, pieces - rank
            # All sequences of the run take as many as fit, or as many of them as it needs
            # for the waiting pieces, of which the last may take fewer.
            full = min(count, waiting // fits)
            rest = min(waiting - full * fits, fits - 1) if full < count else 0
            for begin, number, each in ((first, full, fits), (first + full, 1, rest)):
                if number and each:
                    slots.append(Slots(length, rank, number * each, each, begin, size - space))
                    rank += number * each
                    if space > each * length:
                        insort(open_runs, (space - each * length, begin, number))
            used = full + (rest > 0)
            if used < count:
                insort(open_runs, (space, first + used, count - used))
    return slots


class _TokenizedWords(Lists):
    """Token ids of words."""

    def __init__(self, vocabulary: bytes) -> None:
        super().__init__()
        self._tokenizer = byte_level_tokenizer(vocabulary)
        ids = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(ids.values()) + 1, bool)
        self._ends_word[[i for token, i in ids.items() if token.endswith("</w>")]] = True

    def add(self, new: list[str]) -> None:
        plain = np.fromiter((LETTERS.fullmatch(w) is not None for w in new), bool, len(new))
        # Tokenized as one text, as each word of letters has a single token that ends a word.
        joined = np.array(self._ids([" ".join(compress(new, plain))])[0], np.int64)
        other = self._ids([*compress(new, ~plain)])
        sizes, starts = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
        sizes[plain] = np.diff(np.flatnonzero(self._ends_word[joined]), prepend=-1)
        sizes[~plain] = [*map(len, other)]
        for kind in (plain, ~plain):
            starts[kind] = np.cumsum(sizes[kind]) - sizes[kind]
        starts[~plain] += len(joined)
        ids = np.concatenate((joined, np.fromiter(chain.from_iterable(other), np.int64)))
        self.extend(gather(ids, starts, sizes), sizes)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _words(texts: pa.Array) -> pa.ListArray:
    """Parts of the texts between which the tokenizer never joins characters: words without
    the white space between them, and the marks that follow a word."""
    apart = pc.replace_substring_regex(texts.fill_null(""), "([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?])", r"\1 \2")
    return pc.ascii_split_whitespace(apart)


@lru_cache(1)
def _tokenized_words(vocabulary: bytes) -> WordResults:
    """One table for all tasks of a Python worker."""
    return WordResults(_TokenizedWords(vocabulary))


def tokenized_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document's token ids, with an end
    mark, cut into pieces of ``size`` tokens. A null text is empty.

    ``vocabulary`` is the path of a tokenizer file that drops white space between words.
    """
    content = Path(vocabulary).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = _tokenized_words(content)
        for batch in words.chunks(batches, 1, TEXT_BYTES):
            rows, sizes = results.look_up(_words(batch.column(1)))
            ids = results.table.take(rows).astype("<u4")
            ends = np.cumsum(sums(results.table.sizes(rows), sizes))
            yield _pieces(batch.column(0), np.split(ids, ends[:-1]), size)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _pieces(doc_ids: pa.Array, documents: list[np.ndarray], size: int) -> pa.RecordBatch:
    of, piece, length, check = [], [], [], []
    end = np.array([END_OF_DOCUMENT], "<u4")
    for i, ids in enumerate(documents):
        ids = np.concatenate((ids, end))
        for n, start in enumerate(range(0, len(ids), size)):
            part = ids[start : start + size]
            of.append(i), piece.append(n), length.append(len(part)), check.append(zlib.crc32(part.tobytes()))
    start = np.array(piece, np.int64) * size
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(of, pa.int64())), pa.array(piece, pa.int32()), pa.array(start), pa.array(length, pa.int64()),
         pa.array(check, pa.int64())],
        ["doc_id", "piece", "start", "length", "ids_crc32"])


def ranked_within_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, from 0, among those of equal length. A length that many
    pieces have is numbered in shares, each moved on by those before it."""
    share = F.pmod(F.xxhash64("doc_id", "piece", "row"), F.lit(SHARES))
    dealt = pieces.withColumn("share", share)
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = dealt.groupBy("length", "share").agg(F.count("*").alias("n")).select(
        "length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("row"))
    return dealt.withColumn("within", within).join(shares, ["length", "share"]).withColumn(
        "rank", F.col("before") + F.col("within") - 1).drop("share", "before", "within")


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of every document: ``doc_id``, ``piece``, ``start`` and
    ``length`` in its document's ids, ``ids_crc32``, ``sequence_id`` and its ``offset`` there.

    Only documents longer than a sequence are cut. Sequences are filled from offset 0 on
    without gaps; what is left empty is at their ends. Repeated and null ids are separate
    documents.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "packing", "pieces")
    tokenized_pieces(docs, vocabulary, size).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    pieces = spark.read.parquet(path)
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = [tuple(vars(s).values()) for s in plan(histogram, size)]
    planned = spark.createDataFrame(
        slots, "length long, first_rank long, count long, each long, first_sequence long, first_offset long")
    at = F.col("rank") - F.col("first_rank")
    return ranked_within_length(pieces).join(F.broadcast(planned), "length").where((at >= 0) & (at < F.col("count"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first_sequence") + F.floor(at / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + at % F.col("each") * F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`pack_documents` for the stored documents and the vocabulary in the folder that
    ``TOKENIZER_DIR`` names."""
    return pack_documents(corpus_table(spark, folder, "documents"), default_tokenizer_file("word_bpe_49k.json"))

"""Aligning the tokens of two tokenizers, and counting which tokens stand for each other.

Tokens are laid out by their bytes. Offsets at which tokens of both tokenizers end cut a
text into groups, and tokens within a group whose bytes overlap are linked. How often an id
of one tokenizer is linked to an id of the other, over the whole corpus, tells which ids
correspond: useful to move embeddings or token-level labels from one model to another.

Both tokenizers must begin a new token wherever white space follows a word. Every such
place ends a group, so each distinct word is aligned once. Links stay where their document
is: only counts of id pairs, and links of rare pairs, are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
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
    TEXT_BYTES, Lists, WordResults, byte_level_tokenizer, default_tokenizer_file, spaced_words, sums,
)
from subfunnel.sources.storage import fresh_path

_SHIFT = 20
#: Id pairs held by at least one in so many links are looked up in memory. There can't be
#: more such pairs than this number, however large the corpus is.
FREQUENT = 500_000

_ALIGNED = (
    "doc_id {id}, document long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, times array<int>"
)


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters themselves, and those from U+0100 on for the remaining bytes in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def shared_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each tokenizer lie before every offset at which tokens of both end.
    Each two consecutive ones bound a group."""
    index_a = dict(zip(ends_a.tolist(), range(1, len(ends_a) + 1), strict=True))
    index_b = dict(zip(ends_b.tolist(), range(1, len(ends_b) + 1), strict=True))
    shared = sorted(index_a.keys() & index_b.keys())
    return tuple(np.fromiter(map(index.__getitem__, shared), np.int64, len(shared)) for index in (index_a, index_b))


class _Alignments:
    """Alignments of words with the white space before them. ``groups`` is null where the
    tokenizers' bytes aren't those of the word."""

    def __init__(self, vocabulary_a: bytes, model_b: bytes) -> None:
        import sentencepiece

        self.counts, self.links = Lists(), Lists()
        self.groups: list[str | None] = []
        self._a = byte_level_tokenizer(vocabulary_a)
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        byte = byte_of_character()
        ids = sorted((i, t) for t, i in self._a.get_vocab(with_added_tokens=False).items())
        self._bytes_a = [b""] * (ids[-1][0] + 1)
        for i, token in ids:
            self._bytes_a[i] = bytes(map(byte.__getitem__, token))
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._bytes_b = [bytes([int(p[3:-1], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(pieces)]
        # Each id's text within a group, and at the end of its part of the group.
        self._text_a, self._text_b = (
            np.array([[f"{i},", f"{i}{end}"] for i in range(len(entries))], object)
            for entries, end in ((self._bytes_a, "|"), (self._bytes_b, ";")))
        self._sizes_a, self._sizes_b = (np.array([*map(len, e)]) for e in (self._bytes_a, self._bytes_b))

    def keep(self, rows: np.ndarray) -> None:
        self.counts.keep(rows)
        self.links.keep(rows)
        self.groups = [self.groups[r] for r in rows.tolist()]

    def add(self, new: list[str]) -> None:
        found_a = [e.ids for e in self._a.encode_batch_fast(new, add_special_tokens=False)]
        # A line break in front takes the space that this tokenizer adds; neither joins with
        # what follows, so both are dropped again.
        found_b = [ids[2:] for ids in self._b.encode(["\n" + w for w in new], num_threads=1)]
        whole = [b"".join(map(self._bytes_a.__getitem__, a)) == b"".join(map(self._bytes_b.__getitem__, b)) == w.encode()
                 for w, a, b in zip(new, found_a, found_b, strict=True)]
        sizes_a, sizes_b = (
            np.fromiter((len(ids) * w for ids, w in zip(found, whole, strict=True)), np.int64, len(new)) for found in (found_a, found_b))
        a, b = (np.fromiter(chain.from_iterable(compress(found, whole)), np.int64) for found in (found_a, found_b))
        self._align(a, b, sizes_a, sizes_b, whole)

    def _align(self, a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray, whole: list[bool]) -> None:
        """Aligns the tokens of all words at once, as if they were one text: where a word ends,
        so do tokens of both tokenizers."""
        ends_a, ends_b = np.cumsum(self._sizes_a[a]), np.cumsum(self._sizes_b[b])
        cuts_a, cuts_b = shared_ends(ends_a, ends_b)
        word_ends = np.cumsum(sizes_a)
        groups_before = np.searchsorted(cuts_a, np.append(0, word_ends), "right")
        self.counts.extend(np.stack([sizes_a, sizes_b, np.diff(groups_before)], 1).ravel(), np.full(len(sizes_a), 3))
        # Bytes between two neighbouring ends lie in one token of each: these two are linked.
        ends = np.union1d(ends_a, ends_b)
        of_a, of_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        links_before = np.searchsorted(of_a, np.append(0, word_ends))
        self.links.extend(a[of_a] << _SHIFT | b[of_b], np.diff(links_before))
        self.groups += self._written(a, b, cuts_a, cuts_b, sizes_a + sizes_b, whole)

    def _written(self, a, b, cuts_a, cuts_b, sizes, whole) -> list[str | None]:
        """The groups of each word as text."""
        text = np.empty(len(a) + len(b), object)
        at_a, at_b = np.arange(len(a)), np.arange(len(b))
        group_a, group_b = np.searchsorted(cuts_a, at_a, "right"), np.searchsorted(cuts_b, at_b, "right")
        # A group's ids of the first tokenizer stand before those of the second.
        text[at_a + np.append(0, cuts_b)[group_a]] = self._text_a[a, (at_a + 1 == cuts_a[group_a]).astype(int)]
        text[at_b + cuts_a[group_b]] = self._text_b[b, (at_b + 1 == cuts_b[group_b]).astype(int)]
        ends = np.cumsum(sizes).tolist()
        text = text.tolist()
        return ["".join(text[end - n : end])[:-1] if w else None for end, n, w in zip(ends, sizes.tolist(), whole, strict=True)]


@lru_cache(1)
def _alignments(vocabulary_a: bytes, model_b: bytes) -> WordResults:
    """One table for all tasks of a Python worker."""
    return WordResults(_Alignments(vocabulary_a, model_b))


def _aligned_texts(results: WordResults, texts: pa.Array) -> list[pa.Array]:
    """For each text: token, group and link counts, the digest of its groups, and its
    distinct links with their numbers."""
    table = results.table
    # A text that is null or empty has nothing to align; any other begins with the added space.
    has_text = pc.greater(pc.binary_length(texts.fill_null("")), 0)
    rows, sizes = results.look_up(spaced_words(pc.if_else(has_text, pc.binary_join_element_wise(" ", texts.fill_null(""), ""), "")))
    ends = np.cumsum(sizes)
    groups = [[table.groups[r] for r in rows[e - n : e].tolist()] for e, n in zip(ends, sizes, strict=True)]
    whole = np.array([None not in g for g in groups], bool) & has_text.to_numpy(zero_copy_only=False)
    rows = rows[np.repeat(whole, sizes)]
    sizes = sizes * whole
    counts = table.counts.take(rows).reshape(-1, 3)
    n_links = sums(table.links.sizes(rows), sizes)
    document = np.repeat(np.arange(len(texts)), n_links)
    links, times = np.unique(document << 2 * _SHIFT | table.links.take(rows), return_counts=True)
    bounds = pa.array(np.searchsorted(links, np.arange(len(texts) + 1) << 2 * _SHIFT), pa.int32())
    digests = [hashlib.sha256(";".join(g).encode()).hexdigest() if n else "" for g, n in zip(groups, sizes, strict=True)]
    return [
        *[pa.array(sums(counts[:, i], sizes)) for i in range(3)], pa.array(n_links), pa.array(digests, pa.string()),
        pa.ListArray.from_arrays(bounds, pa.array(links & ((1 << 2 * _SHIFT) - 1))),
        pa.ListArray.from_arrays(bounds, pa.array(times, pa.int32())),
    ]


def aligned_documents(docs: DataFrame, vocabulary_a: str, model_b: str) -> DataFrame:
    """Every document's alignment: counts of tokens, groups and links, a digest of its
    groups, and its distinct linked id pairs (``pairs``) with their numbers (``times``).

    ``vocabulary_a`` is the path of a byte-level tokenizer file, ``model_b`` that of a
    sentence-piece model that puts a space in front of texts; the other tokenizer gets the
    same space. ``document`` numbers the rows, as ids may repeat.
    """
    files = [Path(vocabulary_a).read_bytes(), Path(model_b).read_bytes()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = _alignments(*files)
        for batch in words.chunks(batches, 2, TEXT_BYTES):
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *_aligned_texts(results, batch.column(2))], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = _ALIGNED.format(id=id_type)
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select("doc_id", F.monotonically_increasing_id().alias("document"), "text").mapInArrow(run, schema)


def pair_counts(links: DataFrame) -> DataFrame:
    """(pair, n, best) for every linked id pair: the number of documents that hold it, and
    whether no pair of its first id is held by more."""
    counts = links.groupBy("pair").agg(F.count("*").alias("n"))
    # An id has at most as many partners as the other vocabulary has entries.
    partners = Window.partitionBy(F.shiftright("pair", _SHIFT))
    return counts.withColumn("best", F.col("n") == F.max("n").over(partners))


def align_documents(docs: DataFrame, vocabulary_a: str, model_b: str) -> DataFrame:
    """:func:`aligned_documents` without the pairs, but with ``n_best``, the links whose id
    pair is held by the most documents among all pairs of its first id, and ``count_sum``,
    the sum over links of the number of documents that hold their pair.

    A text that is null or empty, or whose tokens don't give back its bytes, has no tokens:
    zeros everywhere and an empty digest. There is a row for every row of ``docs``.
    """
    spark = docs.sparkSession
    # Stored once: tokenizing costs more than all else, and the pairs are read twice.
    path = fresh_path(spark, "token-alignment", "documents")
    aligned_documents(docs, vocabulary_a, model_b).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    links = aligned.select("document", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    path = fresh_path(spark, "token-alignment", "pairs")
    pair_counts(links).write.parquet(path)
    counts = spark.read.parquet(path)
    frequent = F.col("n") * FREQUENT >= counts.agg(F.sum("n")).scalar()
    known = F.broadcast(counts.where(frequent))
    counted = links.join(known, "pair").union(
        links.join(F.broadcast(counts.where(frequent).select("pair")), "pair", "left_anti").join(counts.where(~frequent), "pair"))
    scores = counted.groupBy("document").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    nothing = F.lit(0).cast("long")
    return aligned.join(scores, "document", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", nothing).alias("n_best"),
        F.coalesce("count_sum", nothing).alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`align_documents` for the stored documents and the vocabularies in the folder
    that ``TOKENIZER_DIR`` names."""
    return align_documents(
        corpus_table(spark, folder, "documents"), default_tokenizer_file("byte_bpe_50k.json"),
        default_tokenizer_file("piece_bpe_32k.model"))

"""Grouping spelling variants: words one edit away from a far more frequent word.

Two words one edit apart agree in the first or the second half of either. So the vocabulary
is searched twice, reading words from their start and from their end: the first half must
match exactly, the rest with one edit. Words are kept sorted in blocks, and a word is only
looked for in the blocks that hold words beginning like its first half. Each block is
searched through an FM-index, for many words at once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subfunnel.llm.blocks import map_groups, plain
from subfunnel.llm.words import gather
from subfunnel.sources.storage import cut_lineage

#: Words of a block, about.
BLOCK_WORDS = 10_000
#: Words searched for at once; bounds the memory of a search.
AT_ONCE = 2_000
#: A word's form must be at least this many times as frequent.
RATIO = 2
_LAST = chr(0x10FFFF)


def text_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of Latin letters in the texts, with A-Z in lower case.
    A null text has no words."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.translate("text", upper, upper.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(r"([a-zÀ-ÿ]+)"))).alias("word"))


def vocabulary(occurrences: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """(word, n): how often each word occurs, without short and rare words."""
    long_enough = occurrences.where(F.char_length("word") >= shortest)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= rarest)


class FmIndex:
    """An FM-index of distinct words, which finds words character by character from their
    start.

    The words are written backwards, each followed by a 0, and that text's suffixes sorted.
    The suffixes that begin with the end of a word read backwards are consecutive ranks. Adding a
    character on the far side maps both ends of such an interval to a new one.
    """

    def __init__(self, flat: np.ndarray, sizes: np.ndarray) -> None:
        """``flat`` holds the words' characters, from 1 on, one word after another."""
        ends = np.cumsum(sizes + 1)
        text = np.zeros(len(flat) + len(sizes), np.int64)
        owner = np.repeat(np.arange(len(sizes)), sizes + 1)
        place = np.arange(len(text)) - (ends - sizes - 1)[owner]
        inside = place < sizes[owner]
        text[inside] = flat[(np.cumsum(sizes) - 1)[owner[inside]] - place[inside]]
        suffixes = _sorted_suffixes(text)
        self.characters = np.unique(flat)
        # The word that begins after a suffix's first character, a 0; the text is a circle.
        self._word = np.roll(owner, -1)[suffixes]
        self._size = len(text)
        # Sorted by character before the suffix, then by rank: the place of (character, rank)
        # is the rank of the suffix that is longer by this character.
        self._steps = np.sort(text[suffixes - 1] * self._size + np.arange(self._size))

    def extend(self, character: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more character of each word."""
        base = character * self._size
        return np.searchsorted(self._steps, base + low), np.searchsorted(self._steps, base + high)

    def near(self, flat: np.ndarray, sizes: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (searched word, indexed word) one edit apart that agree in at least the first
        ``exact`` characters of the searched word.

        Of equal edits within a run of one letter only the last is tried, so that each
        indexed word is found once.
        """
        text = np.zeros(len(flat) + len(sizes) + 1, np.int64)  # a 0 after each word
        first = np.cumsum(sizes + 1) - sizes - 1
        text[np.arange(len(flat)) + np.repeat(np.arange(len(sizes)), sizes)] = flat
        word = np.arange(len(sizes))
        low, high = self.extend(np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), np.full(len(sizes), self._size))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        edited = (word[:0],) * 4
        step = 0
        while len(word) or len(edited[0]):
            # Intervals with the edit behind them: the rest must match to the end.
            edited = self._follow(text, first, sizes, *edited, found)
            if len(word):
                here = first[word] + step
                may = np.flatnonzero(step >= exact[word])
                edited = tuple(map(np.concatenate, zip(edited, *self._edit(
                    text, here[may], word[may], np.full(len(may), step), sizes, low[may], high[may]), strict=True)))
                going = sizes[word] > step
                low, high = self.extend(text[here[going]], low[going], high[going])
                word = word[going][low < high]
                low, high = low[low < high], high[low < high]
            step += 1
        if not found:
            return word, word
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _edit(self, text, here, word, at, sizes, low, high) -> Iterator[tuple[np.ndarray, ...]]:
        """States after a dropped, an added or a replaced character before ``at``."""
        drop = (at < sizes[word]) & (text[here] != text[here + 1])
        yield word[drop], at[drop] + 1, low[drop], high[drop]
        n = len(self.characters)
        other = np.tile(self.characters, len(word))
        word, at, here, low, high = (np.repeat(x, n) for x in (word, at, here, low, high))
        differs = other != text[here]
        word, at, low, high, other = (x[differs] for x in (word, at, low, high, other))
        low, high = self.extend(other, low, high)
        some = low < high
        word, at, low, high = (x[some] for x in (word, at, low, high))
        yield word, at, low, high
        more = at < sizes[word]
        yield word[more], at[more] + 1, low[more], high[more]

    def _follow(self, text, first, sizes, word, at, low, high, found) -> tuple[np.ndarray, ...]:
        if not len(word):
            return word, at, low, high
        ends = at == sizes[word]
        low, high = self.extend(text[first[word] + at], low, high)
        some = low < high
        done = some & ends
        found.append((word[done], self._word[low[done]]))
        some &= ~ends
        return word[some], at[some] + 1, low[some], high[some]


def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Positions of the text in the order of what follows them, around the end."""
    rank, width = np.unique(text, return_inverse=True)[1], 1
    order = np.argsort(rank, kind="stable")
    while width < len(text):
        key = rank * (len(text) + 1) + np.roll(rank, -width)
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        fresh = np.append(0, np.cumsum(ordered[1:] != ordered[:-1]))
        rank = np.empty_like(rank)
        rank[order] = fresh
        if fresh[-1] == len(text) - 1:
            break
        width *= 2
    return order


def _characters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, one word after another, and the words' lengths."""
    found = column.to_pylist()
    flat = np.frombuffer("".join(found).encode("utf-32-le"), np.uint32).astype(np.int64)
    return flat, np.fromiter(map(len, found), np.int64, len(found))


def _search_block(rows: pa.Table) -> pa.Table:
    """Near words among the indexed words of one block, for the words searched there."""
    indexed = plain(rows["indexed"]).to_numpy(zero_copy_only=False)
    words, searched = rows.filter(pa.array(indexed)), rows.filter(pa.array(~indexed))
    index = FmIndex(*_characters(plain(words["word"]))) if len(words) else None
    one, other = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(searched) if index else 0, AT_ONCE):
        part = searched.slice(start, AT_ONCE)
        at, near = index.near(*_characters(plain(part["word"])), plain(part["exact"]).to_numpy())
        one.append(at + start), other.append(near)
    one, other = np.concatenate(one), np.concatenate(other)
    return pa.table({
        "word": searched["word"].take(one), "n": searched["n"].take(one),
        "near": words["word"].take(other), "near_n": words["n"].take(other)})


def _near_from_start(vocabulary: DataFrame, blocks: int, exact: F.Column) -> DataFrame:
    """(word, n, near, near_n) for words one edit apart that agree in the first ``exact``
    characters of ``word``."""
    # The first word of each block; there is one for every so many words.
    parts = vocabulary.repartitionByRange(blocks, "word").groupBy(F.spark_partition_id()).agg(F.min("word").alias("first"))
    bounds = sorted(r.first for r in parts.select("first").collect())[1:]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, exact = batch.column(0).to_pylist(), batch.column(2).to_numpy()
            own = np.array([bisect_right(bounds, w) for w in known], np.int32)
            heads = [w[:e] for w, e in zip(known, exact, strict=True)]
            low = np.array([bisect_right(bounds, h) for h in heads], np.int64)
            sizes = np.array([bisect_right(bounds, h + _LAST) for h in heads], np.int64) + 1 - low
            row = np.repeat(np.arange(len(known)), sizes)
            block = gather(np.arange(len(bounds) + 1), low, sizes).astype(np.int32)
            for indexed, of, where in ((True, np.arange(len(known)), own), (False, row, block)):
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(of)) for c in batch.columns), pa.array(where), pa.array(np.full(len(of), indexed))],
                    ["word", "n", "exact", "block", "indexed"])

    rows = vocabulary.select("word", "n", exact.cast("long").alias("exact")).mapInArrow(
        placed, "word string, n long, exact long, block int, indexed boolean")
    return map_groups(rows, ["block"], _search_block, "word string, n long, near string, near_n long")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two words of ``vocabulary`` (word, n) that differ by
    exactly one inserted, deleted or replaced character; each pair both ways, once."""
    blocks = 1 + vocabulary.count() // BLOCK_WORDS
    half = F.floor(F.char_length("word") / 2)
    backwards = vocabulary.select(F.reverse("word").alias("word"), "n")
    from_end = _near_from_start(backwards, blocks, F.char_length("word") - half)
    return _near_from_start(vocabulary, blocks, half).union(
        from_end.select(F.reverse("word"), "n", F.reverse("near"), "near_n")).distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from word to word ends.

    Each round doubles the steps taken. Frequencies at least double with every form, so
    there are few rounds.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return reached


def group_variants(occurrences: DataFrame) -> DataFrame:
    """Every frequent word with the word it is a variant of.

    ``occurrences`` has a row with ``word`` for each word of the corpus; null words are left
    out. ``form`` is the most frequent word one edit away (ties: the smallest), if it is at
    least ``RATIO`` times as frequent, else null. ``root`` is where the forms lead in the end,
    the word itself if it has none. ``n``, ``form_n`` count occurrences, ``n_near`` the words
    one edit away.
    """
    known = cut_lineage(vocabulary(occurrences))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(known).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= RATIO * F.col("n")
    found = cut_lineage(known.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.order")).alias("form_n")))
    roots = _last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Byte-level BPE: texts to token ids and back.

Each partition keeps an in-memory DuckDB database with the table of mergeable pairs. A
recursive query holds one row per token and word; every step joins neighbouring tokens
with the merge table and contracts each word's leftmost pair of lowest rank, until no pair
is left. Decoding joins ids with the vocabulary and concatenates their bytes in order.

Words repeat, so a partition encodes each distinct word once while it remembers it.
"""

from __future__ import annotations

import base64
import heapq
import os
from dataclasses import dataclass

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.llm import words
from subfunnel.llm.frames import corpus_table, with_text_results

#: Splits a text before merging; no merge crosses a match.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Distinct words that a worker remembers before it starts anew.
REMEMBERED = 300_000
#: The query's cost grows with the square of a word's length. Longer words, in bytes, are
#: contracted one by one with a heap: the same pairs in the same order.
LONG_WORD = 200
_TEXT_BYTES = 1 << 20
_WORDS_PER_QUERY = 20_000

# A token stands at the place of its last byte and knows the id of the token after it (-1 at
# the end of a word), so a step needs no join of tokens with their neighbours.
_ENCODE = """
WITH RECURSIVE state(place, start, id, next, done) AS (
    SELECT place, place, id::BIGINT, next::BIGINT, false FROM word_bytes
    UNION ALL
    SELECT s.place,
           CASE WHEN s.place = best.place THEN best.start ELSE s.start END,
           CASE WHEN s.place = best.place THEN best.id ELSE s.id END,
           CASE WHEN s.place = best.start - 1 THEN best.id ELSE s.next END,
           best.place IS NULL
    FROM state s LEFT JOIN (
        SELECT word, choice & 1099511627775 AS start, choice >> 40 AS id, place, gone FROM (
            SELECT l.place >> 20 AS word,
                   min(m.id << 40 | l.start) AS choice,
                   arg_min(l.start + m.size - 1, m.id << 40 | l.start) AS place,
                   arg_min(l.place, m.id << 40 | l.start) AS gone
            FROM state l JOIN merges m ON m.pair = (l.id << 32 | l.next)
            WHERE l.next >= 0 AND NOT l.done GROUP BY 1)
    ) best ON best.word = s.place >> 20
    WHERE NOT s.done AND (best.place IS NULL OR s.place <> best.gone)
)
SELECT place >> 20 AS word, id::INTEGER AS id FROM state WHERE done ORDER BY place
"""

_DECODE = """
SELECT string_agg(bytes, '' ORDER BY place) AS bytes
FROM runs JOIN vocabulary USING (id) GROUP BY run ORDER BY run
"""


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, and every pair of ids that merges into a third."""

    tokens: list[bytes]
    merges: np.ndarray

    @staticmethod
    def read(path: str) -> Vocabulary:
        """From a file with a base64 token and its rank, which is its id, on each line."""
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        merges = [
            (left, right, rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        ]
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        return Vocabulary(tokens, np.array(merges, np.int32).reshape(-1, 3))


def _marked(n: int, *places: np.ndarray) -> np.ndarray:
    """All the places, from 0 to n, in order."""
    marks = np.zeros(n + 1, bool)
    for some in places:
        marks[some] = True
    return np.flatnonzero(marks)


class Known:
    """Short sequences by a hash of what they stand for, in flat arrays."""

    def __init__(self, kind: type):
        self._keys, self._starts, self._sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._flat = np.zeros(0, kind)

    def __len__(self) -> int:
        return len(self._keys)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Which of the keys have no sequence yet."""
        at = np.minimum(np.searchsorted(self._keys, keys), max(len(self._keys) - 1, 0))
        return self._keys[at] != keys if len(self._keys) else np.ones(len(keys), bool)

    def learn(self, keys: np.ndarray, sizes: np.ndarray, flat: np.ndarray) -> None:
        """Adds sequences under new, distinct keys."""
        starts = len(self._flat) + np.cumsum(sizes) - sizes
        order = np.argsort(keys)
        at = np.searchsorted(self._keys, keys[order])
        self._keys = np.insert(self._keys, at, keys[order])
        self._starts = np.insert(self._starts, at, starts[order])
        self._sizes = np.insert(self._sizes, at, sizes[order])
        self._flat = np.concatenate([self._flat, flat])

    def read(self, keys: np.ndarray, index: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Sizes and joined content of the keys' sequences, or of ``keys[index]``."""
        at = np.searchsorted(self._keys, keys)
        at = at if index is None else at[index]
        return self._sizes[at], words.gather(self._flat, self._starts[at], self._sizes[at])


class Learned:
    """What texts have taught so far: the ids of words, those of units of one or more words,
    and the bytes of runs of tokens."""

    def __init__(self):
        self.words, self.units, self.runs = Known(np.int32), Known(np.int32), Known(np.uint8)


class Coder:
    """Encodes and decodes many texts at once with one vocabulary. Adds to ``learned``, which
    may outlive the coder."""

    def __init__(self, vocabulary: Vocabulary, learned: Learned | None = None):
        self.vocabulary = vocabulary
        self._learned = learned or Learned()
        tokens = vocabulary.tokens
        left, right, merged = vocabulary.merges.T
        sizes = np.array([len(t) for t in tokens], np.int32)
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "80MB"})
        self._load("merges", {
            "pair": left.astype(np.int64) << 32 | right, "id": merged.astype(np.int64), "size": sizes[merged]})
        self._load("vocabulary", {"id": np.arange(len(tokens), dtype=np.int32), "bytes": [t.hex() for t in tokens]})
        self._pairs: dict[tuple[int, int], int] = {}
        self._byte_id = np.zeros(256, np.int32)
        for rank, token in enumerate(tokens):
            if len(token) == 1:
                self._byte_id[token[0]] = rank
        self._whole = {t: [i] for i, t in enumerate(tokens) if t}
        self._opens_word = np.array([t[:1] in (b" ", b"\n") for t in tokens])
        self._split = regex.compile(SPLIT)

    def _load(self, name: str, columns: dict) -> None:
        rows = pa.table(columns)
        self._db.register("loading", rows)
        self._db.execute(f"CREATE TABLE {name} AS SELECT * FROM loading")
        self._db.unregister("loading")

    def _contract_long(self, word: bytes) -> list[int]:
        if not self._pairs:
            self._pairs = {(int(a), int(b)): int(m) for a, b, m in self.vocabulary.merges}
        ids = self._byte_id[np.frombuffer(word, np.uint8)].tolist()
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else len(ids)
            if j < len(ids) and (merged := self._pairs.get((ids[i], ids[j]))) is not None:
                heapq.heappush(heap, (merged, i, ids[i], ids[j]))

        for i in range(len(ids)):
            offer(i)
        while heap:
            merged, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one of the two has merged otherwise
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            offer(i)
            offer(before[i])
        return [i for i in ids if i >= 0]

    def _contract(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each word, and all their ids."""
        sizes = np.array([len(w) for w in found])
        data = np.frombuffer(b"".join(found), np.uint8)
        offset = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = (np.repeat(np.arange(len(found)), sizes) << 20) + offset
        ids = self._byte_id[data]
        after = np.append(ids[1:], -1)
        after[np.cumsum(sizes) - 1] = -1
        self._db.register("word_bytes", pa.table({"place": place, "id": ids, "next": after}))
        rows = self._db.sql(_ENCODE).to_arrow_table()
        return np.bincount(rows.column("word").to_numpy(), minlength=len(found)), rows.column("id").to_numpy()

    def _learn_words(self, keys: np.ndarray, found: list[bytes]) -> None:
        direct = [self._whole.get(w) or (self._contract_long(w) if len(w) > LONG_WORD else None) for w in found]
        ready = np.array([d is not None for d in direct], bool)
        ids = [d for d in direct if d is not None]
        self._learned.words.learn(keys[ready], np.array([len(i) for i in ids], np.int64), np.array([x for i in ids for x in i], np.int32))
        todo = np.flatnonzero(~ready)
        for at in range(0, len(todo), _WORDS_PER_QUERY):
            some = todo[at : at + _WORDS_PER_QUERY]
            self._learned.words.learn(keys[some], *self._contract([found[i] for i in some]))

    def _learn_units(self, keys: np.ndarray, units: list[str]) -> None:
        pieces = [self._split.findall(u) for u in units]
        found = [p.encode() for ps in pieces for p in ps]
        ends = np.cumsum([len(f) for f in found])
        data = np.frombuffer(b"".join(found), np.uint8)
        word_keys = words.bytes_hash(data, np.append(0, ends[:-1]), ends)
        distinct, first = np.unique(word_keys, return_index=True)
        new = self._learned.words.missing(distinct)
        self._learn_words(distinct[new], [found[i] for i in first[new]])
        sizes, ids = self._learned.words.read(word_keys)
        unit = np.repeat(np.arange(len(units)), [len(ps) for ps in pieces])
        self._learned.units.learn(keys, np.bincount(unit, sizes, len(units)).astype(np.int64), ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's begin (and the last
        end)."""
        if len(self._learned.words) > REMEMBERED or len(self._learned.units) > REMEMBERED:
            self._learned.words, self._learned.units = Known(np.int32), Known(np.int32)
        data, bounds = words.encoded(texts)
        # White space and the word after it encode on their own, unless the word ends in a
        # wider white space (such as U+3000): then the text is one unit.
        cuts = _marked(len(data), words.edges(data, bounds)[1], bounds)
        raw = data.tobytes()
        while True:
            keys, first, index = np.unique(words.bytes_hash(data, cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
            new = np.flatnonzero(self._learned.units.missing(keys))
            begin, end = cuts[first[new]], cuts[first[new] + 1]
            units = [raw[b:e].decode() for b, e in zip(begin.tolist(), end.tolist(), strict=True)]
            loose = np.array([u[-1] > "\x7f" and u[-1].isspace() for u in units], bool)
            loose &= ~(np.isin(begin, bounds) & np.isin(end, bounds))
            if not loose.any():
                break
            where = cuts[:-1][np.isin(index, new[loose])]
            whole = np.unique(np.searchsorted(bounds, where, "right") - 1)
            text = np.searchsorted(bounds, cuts, "right") - 1
            cuts = cuts[~np.isin(text, whole) | np.isin(cuts, bounds)]
        if units:
            self._learn_units(keys[new], units)
        sizes, ids = self._learned.units.read(keys, index)
        return ids, np.append(0, np.cumsum(sizes))[np.searchsorted(cuts, bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all lists of ids, where list i is ``ids[bounds[i]:bounds[i + 1]]``, and
        where each list's begin. An id that the vocabulary lacks is an error."""
        if len(self._learned.runs) > REMEMBERED:
            self._learned.runs = Known(np.uint8)
        # Runs of tokens that start where a word does repeat; each is decoded once.
        cuts = _marked(len(ids), np.flatnonzero(self._opens_word[ids]), bounds)
        hashes = words.ranges_hash(words.mix(ids.astype(np.uint64) + np.uint64(1)), cuts[:-1], cuts[1:])
        keys, first, index = np.unique(hashes, return_index=True, return_inverse=True)
        new = self._learned.runs.missing(keys)
        if new.any():
            begin, sizes = cuts[first[new]], np.diff(cuts)[first[new]]
            self._db.register("runs", pa.table({
                "run": np.repeat(np.arange(len(sizes)), sizes), "place": np.arange(sizes.sum()),
                "id": words.gather(ids, begin, sizes)}))
            digits, ends = words.encoded(self._db.sql(_DECODE).to_arrow_table().column("bytes").combine_chunks())
            decoded = np.frombuffer(bytes.fromhex(digits.tobytes().decode()), np.uint8)
            self._learned.runs.learn(keys[new], np.diff(ends) // 2, decoded)
        sizes, data = self._learned.runs.read(keys, index)
        return data, np.append(0, np.cumsum(sizes))[np.searchsorted(cuts, bounds)]


_learned: dict[int, Learned] = {}


def _coder(vocabulary: Vocabulary) -> Coder:
    """A coder for one partition. Only what it learns stays in the worker process for the next
    one: the database takes several times that room, also while later jobs run there."""
    key = hash((len(vocabulary.tokens), vocabulary.merges.tobytes()))
    if key not in _learned:
        _learned.clear()
        _learned[key] = Learned()
    return Coder(vocabulary, _learned[key])


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, keep: list[str], into: str = "tokens") -> DataFrame:
    """The ``keep`` columns and, in ``into``, the token ids of each whole ``text``. A null
    or empty text has none. Special tokens are ordinary text."""
    def setup():
        coder = _coder(vocabulary)

        def encode(texts: pa.Array) -> dict[str, pa.Array]:
            ids, bounds = coder.encode(texts)
            return {"ids": pa.ListArray.from_arrays(bounds.astype(np.int32), ids)}

        return encode

    return with_text_results(docs, keep, into, "ids array<int>", setup, _TEXT_BYTES).withColumn(into, F.col(into)["ids"])


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, the token ids of each whole ``text`` (``tokens``) and the bytes
    that these ids stand for (``decoded``), to check a text's round trip. One worker does
    both, so a task holds the vocabulary once."""
    def setup():
        coder = _coder(vocabulary)

        def code(texts: pa.Array) -> dict[str, pa.Array]:
            ids, bounds = coder.encode(texts)
            return {"tokens": pa.ListArray.from_arrays(bounds.astype(np.int32), ids), "decoded": _binary(*coder.decode(ids, bounds))}

        return code

    coded = with_text_results(docs, keep, "coded", "tokens array<int>, decoded binary", setup, _TEXT_BYTES)
    return coded.select(*keep, "coded.tokens", "coded.decoded")


def _binary(data: np.ndarray, places: np.ndarray) -> pa.Array:
    """The ranges of data that begin at ``places`` (whose last is the end)."""
    return pa.Array.from_buffers(
        pa.binary(), len(places) - 1, [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(data)])


def decode_tokens(rows: DataFrame, vocabulary: Vocabulary, tokens: str = "tokens", into: str = "decoded") -> DataFrame:
    """All columns and, in ``into``, the bytes that the ids in ``tokens`` stand for. Null
    ids decode like an empty list."""
    from pyspark.sql import types as T

    names = rows.columns

    def run(batches):
        coder = _coder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                lists = part.column(names.index(tokens)).fill_null([])
                bounds = lists.offsets.to_numpy().astype(np.int64)
                decoded = _binary(*coder.decode(lists.flatten().to_numpy(), bounds - bounds[0]))
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*names, into])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(into, T.BinaryType())]))


def default_rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: ``doc_id``, ``n_tokens``, and SHA-256 of
    the comma-joined ids (``ids_sha256``) and of the decoded bytes (``decoded_sha256``)."""
    vocabulary = Vocabulary.read(rank_file or default_rank_file())
    coded = encode_and_decode(corpus_table(spark, folder, "documents"), vocabulary, ["doc_id"])
    return coded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

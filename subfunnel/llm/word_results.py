"""Results of a costly function of words, computed once for each distinct word.

Many tokenizers never join characters across the start of a run of white space. A text's
tokens are then those of its words one after another, and as words repeat, looking them up
costs far less than tokenizing every text.
"""

from __future__ import annotations

import os
from array import array
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from subfunnel.llm.words import gather

#: Characters with the Unicode property White_Space, which ``\s`` means to tokenizers.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Text given to Arrow at once: enough for words to repeat, and little for a task.
TEXT_BYTES = 1 << 22
#: Characters of distinct words to remember in one Python worker, counting some for each
#: word's own upkeep.
REMEMBERED = 10_000_000
_UPKEEP = 16


class Lists:
    """Lists of whole numbers, one for each word, laid end to end."""

    def __init__(self) -> None:
        self._flat, self._ends = array("q"), array("q", [0])

    def extend(self, flat: np.ndarray, sizes: np.ndarray) -> None:
        """Adds lists of these sizes, given one after another."""
        self._ends.frombytes((len(self._flat) + np.cumsum(sizes, dtype=np.int64)).tobytes())
        self._flat.frombytes(np.asarray(flat, np.int64).tobytes())

    def keep(self, rows: np.ndarray) -> None:
        """Keeps only the lists of ``rows``, numbered anew."""
        flat, sizes = self.take(rows), self.sizes(rows)
        self._flat, self._ends = array("q"), array("q", [0])
        self.extend(flat, sizes)

    def sizes(self, rows: np.ndarray) -> np.ndarray:
        ends = np.frombuffer(self._ends, np.int64)
        return ends[rows + 1] - ends[rows]

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The lists of ``rows``, one after another."""
        ends = np.frombuffer(self._ends, np.int64)
        flat = np.frombuffer(self._flat, np.int64) if self._flat else np.zeros(0, np.int64)
        return gather(flat, ends[rows], ends[rows + 1] - ends[rows])


class _Rows(dict):
    """Numbers words in order of their first appearance and lists the ``fresh`` ones."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.fresh.append(word)
        return row


class ResultTable(Protocol):
    """Results of words, numbered in the order in which they were added."""

    def add(self, new: list[str]) -> None: ...

    def keep(self, rows: np.ndarray) -> None:
        """Keeps only the results of ``rows``, numbered anew."""


class WordResults:
    """Looks up words in a table of results.

    New words are added to the table. When it holds too many characters, the words that were
    met most often stay, so a worker's memory is bounded whatever the texts contain.
    """

    def __init__(self, table: ResultTable) -> None:
        self.table = table
        self._rows, self._met, self._held = _Rows(), np.zeros(0, np.int64), 0

    def look_up(self, words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The table row of every word, and the number of words in each list. The rows hold
        until the next call."""
        if self._held > REMEMBERED:
            self._forget()
        distinct = words.flatten().dictionary_encode()
        rows = np.fromiter(map(self._rows.__getitem__, distinct.dictionary.to_pylist()), np.int64, len(distinct.dictionary))
        if fresh := self._rows.fresh:
            self._held += sum(map(len, fresh)) + _UPKEEP * len(fresh)
            self.table.add(fresh)
            self._rows.fresh = []
        rows = rows[distinct.indices.to_numpy()]
        met = np.bincount(rows, minlength=len(self._rows))
        met[: len(self._met)] += self._met
        self._met = met
        return rows, words.value_lengths().to_numpy().astype(np.int64)

    def _forget(self) -> None:
        """Keeps the words met most often, up to half of what may be held."""
        known = list(self._rows)
        weight = np.fromiter(map(len, known), np.int64, len(known)) + _UPKEEP
        order = np.argsort(-self._met, kind="stable")
        kept = np.sort(order[np.cumsum(weight[order]) <= REMEMBERED // 2])
        self.table.keep(kept)
        # Words met long ago count less and less.
        self._met, self._held = self._met[kept] // 2, int(weight[kept].sum())
        self._rows = _Rows()
        self._rows.update((known[row], i) for i, row in enumerate(kept.tolist()))


def spaced_words(texts: pa.Array) -> pa.ListArray:
    """The words of texts without nulls, each with the white space before it; white space at
    the end of a text is a word of its own."""
    # Any character that no text holds can mark where to cut.
    mark = next(m for m in map(chr, range(1, 0x110000)) if not pc.any(pc.match_substring(texts, m)).as_py())
    marked = pc.replace_substring_regex(texts, f"([^{WHITE_SPACE}])([{WHITE_SPACE}])", f"\\1{mark}\\2")
    return pc.split_pattern(marked, mark)


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each run of values; ``sizes`` are the lengths of the runs."""
    total = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def default_tokenizer_file(name: str) -> str:
    """The tokenizer file of that name in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_level_tokenizer(content: bytes):
    """The tokenizer of a tokenizer file's content. Special tokens in texts are plain text,
    and a task keeps to its own core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    return tokenizer

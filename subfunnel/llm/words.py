"""Words, word hashes and word windows of a batch of texts, as flat numpy arrays.

A word is a maximal run of characters other than space and U+0009 to U+000D. These are
single bytes in UTF-8, so words are found on the encoded bytes of many texts at once.
Hashes are 64-bit polynomial hashes over a random byte table; two different sequences
share one with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; bounds a task's working memory. A longer text is
#: handled alone.
CHUNK_BYTES = 1 << 18

_BYTE = np.random.default_rng(20).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_powers = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), np.uint64(base))
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if len(have) <= 2 * CHUNK_BYTES:  # those for a single long text aren't kept
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ranges_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range of values, independent of where the range starts."""
    n = len(values)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _power(_BASE, n), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(pow(_BASE, -1, 1 << 64), n + 1)[starts])


def bytes_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range of bytes."""
    return ranges_hash(_BYTE[data], starts, ends)


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of ``flat`` that start at ``starts``, one after another."""
    shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return flat[shift + np.arange(len(shift))]


@dataclass
class Words:
    """The words of some texts. ``start`` and ``end`` are byte positions in ``data``,
    ``first`` holds each text's first word and, at the end, the number of words."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def count(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.count)

    def starts(self, n: int) -> np.ndarray:
        """First word of every run of n consecutive words within one text."""
        at = np.arange(max(0, len(self.hash) - n + 1))
        last_start = np.repeat(self.first[1:] - n, self.count)
        return at[at <= last_start[: len(at)]]

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of n consecutive words within one text."""
        at = self.starts(n)
        return at, ranges_hash(self.hash, at, at + n)

    def sequences(self) -> np.ndarray:
        """Hash of each text's whole word sequence."""
        return ranges_hash(self.hash, self.first[:-1], self.first[1:])


def encoded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts, one after another, and where each starts (and the last
    ends). A null text has no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def split(texts: pa.Array, lower: bool = False) -> Words:
    """Words of the texts; ``lower`` hashes A-Z like a-z."""
    data, bounds = encoded(texts)
    start, end = edges(data, bounds)
    hashes = ranges_hash((_LOWER_BYTE if lower else _BYTE)[data], start, end)
    return Words(data, bounds, start, end, np.searchsorted(start, bounds), hashes)


def edges(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends."""
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)  # a byte of no word on either side
    np.logical_not(_SPACE[data], out=inside[1:-1])
    cut = np.zeros(n + 1, dtype=bool)
    cut[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    return start, np.flatnonzero(inside[:-1] & (~inside[1:] | cut))


def chunks(
    batches: Iterator[pa.RecordBatch], column: int | str = "text", most: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or one longer text."""
    for batch in batches:
        _, bounds = encoded(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to

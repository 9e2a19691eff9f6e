"""Counts that describe how clean a text is."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from subfunnel.llm import words

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_REPEAT_WINDOW = 8


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Set flags between successive bounds."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return np.diff(total[bounds])


def _seen_before(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows equal to an earlier row of their text, and rows equal to a later one."""
    key = words.mix(hashes ^ words.mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    return order[1:][same], order[:-1][same]


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The statistics of each text; a null text counts as empty.

    ``n_words`` counts words; ``word_chars`` their code points; ``n_symbols`` the
    characters ``#*$%&|<>``; ``n_dup_lines`` lines with a word that equal an earlier line;
    ``n_repeat_words`` words inside an 8-word run found twice or more in the text.
    """
    found = words.split(texts)
    data, bounds = found.data, found.bounds
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[found.start] = 1
    inside[found.end] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    starts_char = (data & 0xC0) != 0x80

    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    cut[1:] |= data == ord("\n")
    line_start = np.flatnonzero(cut[:-1])
    line_end = np.append(line_start[1:], len(data))
    newline = np.concatenate([data == ord("\n"), [False]])
    line_end = line_end - newline[line_end - 1] if len(line_end) else line_end
    has_word = np.searchsorted(found.start, line_end) > np.searchsorted(found.start, line_start)
    line_start, line_end = line_start[has_word], line_end[has_word]
    line_text = np.searchsorted(bounds, line_start, "right") - 1
    repeated, _ = _seen_before(line_text, words.bytes_hash(data, line_start, line_end))

    at, window = found.windows(_REPEAT_WINDOW)
    later, earlier = _seen_before(found.text[at], window)
    covers = np.zeros(len(found.hash) + 1, dtype=np.int64)
    twice = np.zeros(len(at), dtype=bool)
    twice[later] = twice[earlier] = True
    np.add.at(covers, at[twice], 1)
    np.subtract.at(covers, at[twice] + _REPEAT_WINDOW, 1)
    return {
        "n_words": found.count,
        "word_chars": _sums(inside & starts_char, bounds),
        "n_symbols": _sums(_SYMBOL[data], bounds),
        "n_dup_lines": np.bincount(line_text[repeated], minlength=len(texts)),
        "n_repeat_words": _sums(np.cumsum(covers[:-1]) > 0, found.first),
    }

"""Token alignment, spelling variants and packing against brute-force versions on made-up
rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from subfunnel.llm import packing, spelling, token_alignment, word_results
from subfunnel.llm.word_results import WHITE_SPACE, default_tokenizer_file

TEXTS = "doc_id long, text string"


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts that mix scripts, all kinds of white space, marks and markup."""
    rng = random.Random(11)
    pieces = [
        "the", "The", "don't", "we'LL", "Straße", "naïve", "é", "́", "日本語", "ΑΣ", "İ", "ﬁ", "42", "3.14", "...", "<s>",
        "<|endoftext|>", "</w>", "<0x41>", "_", "🙂", "a‍b", "\x1c", "\x00", "supercalifragilistic", "É", "ẛ̣", "=" * 9,
    ]
    gaps = [" ", " ", " ", "  ", "\n", "\n\n", "\t", " \n ", "\xa0", " ", " ", "　", "\x85", ""]
    texts = ["".join(rng.choice(pieces) + rng.choice(gaps) for _ in range(rng.randrange(1, 40))) for _ in range(300)]
    texts += [None, "", " ", "\n", "   ", " lead", "trail ", "under▁score", "x" * 20_000, "word " * 500, texts[0], texts[0]]
    return [*enumerate(texts), (None, "no id"), (3, "repeated id")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(odd_texts(), TEXTS).repartition(5)


def test_rare_words_are_forgotten(monkeypatch):
    """Looked up again and again, words have the same results, whatever was forgotten."""
    monkeypatch.setattr(word_results, "REMEMBERED", 2_000)

    class Codes(word_results.Lists):
        def add(self, new: list[str]) -> None:
            self.extend(np.array([ord(c) for w in new for c in w], np.int64), np.array([len(w) for w in new]))

    results, rng = word_results.WordResults(Codes()), random.Random(3)
    for _ in range(60):
        texts = [[f"w{int(rng.expovariate(0.02))}" for _ in range(rng.randrange(40))] for _ in range(5)]
        rows, sizes = results.look_up(pa.array(texts, pa.list_(pa.string())))
        assert "".join(map(chr, results.table.take(rows))) == "".join(w for t in texts for w in t)
        assert sizes.tolist() == [*map(len, texts)]
    assert len(results._rows) < 200


def test_white_space_is_that_of_unicode():
    import regex

    every = "".join(map(chr, range(0x110000)))
    assert regex.findall(r"\s", every) == regex.findall(f"[{WHITE_SPACE}]", every)


def _aligned_by_brute_force(rows):
    a = Tokenizer.from_file(default_tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=default_tokenizer_file("piece_bpe_32k.model"))
    byte = token_alignment.byte_of_character()
    found = []
    for doc_id, text in rows:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        of_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
        of_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in ((i, b.id_to_piece(i)) for i in ids_b)]
        if text and not b"".join(of_a) == b"".join(of_b) == (" " + text).encode():
            ids_a, ids_b, of_a, of_b = [], [], [], []
        ends_a, ends_b = np.cumsum([0, *map(len, of_a)]), np.cumsum([0, *map(len, of_b)])
        links, j = [], 0
        for i in range(len(ids_a)):
            while j and ends_b[j] > ends_a[i]:
                j -= 1
            while j < len(ids_b) and ends_b[j] < ends_a[i + 1]:
                if ends_b[j + 1] > ends_a[i]:
                    links.append((ids_a[i], ids_b[j]))
                j += 1
        groups, both = [], sorted({*ends_a[1:]} & {*ends_b[1:]})
        for low, high in zip([0, *both], both):
            groups.append("|".join(",".join(str(i) for i, end in zip(ids, ends[1:]) if low < end <= high)
                                   for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
        found.append((doc_id, len(ids_a), len(ids_b), groups, links))
    count = Counter(pair for *_, links in found for pair in set(links))
    best = defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    return Counter(
        (doc_id, n_a, n_b, len(groups), len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc_id, n_a, n_b, groups, links in found)


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 20])
def test_alignment_equals_brute_force(odd_docs, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    files = default_tokenizer_file("byte_bpe_50k.json"), default_tokenizer_file("piece_bpe_32k.model")
    got = Counter(map(tuple, token_alignment.align_documents(odd_docs, *files).collect()))
    assert got == _aligned_by_brute_force(odd_texts())


def test_no_rows(spark):
    none = spark.createDataFrame([], TEXTS)
    files = default_tokenizer_file("byte_bpe_50k.json"), default_tokenizer_file("piece_bpe_32k.model")
    assert token_alignment.align_documents(none, *files).collect() == []
    assert packing.pack_documents(none, default_tokenizer_file("word_bpe_49k.json")).collect() == []
    assert spelling.group_variants(spelling.text_words(none)).collect() == []


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


@pytest.mark.parametrize("block", [spelling.BLOCK_WORDS, 40])
def test_near_words_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng = random.Random(5)
    known = {"".join(rng.choices("abéÿ", k=rng.randrange(1, 8))) for _ in range(900)} | {"aaaaaaa" * 30, "aaaaaaa" * 30 + "b"}
    numbers = {w: rng.randrange(1, 50) for w in known}
    got = [tuple(r) for r in spelling.near_words(spark.createDataFrame(list(numbers.items()), "word string, n long")).collect()]
    want = {(a, numbers[a], b, numbers[b]) for a in known for b in known if one_edit_apart(a, b)}
    assert len(got) == len(set(got)) and set(got) == want


def test_forms_lead_to_roots(spark):
    counted = {"colour": 40, "color": 90, "colors": 20, "collors": 9, "colorz": 10, "rareword": 2, "color1": 0, "four": 99, "Ábcde": 3}
    rows = [(w,) for w, n in counted.items() for _ in range(n)] + [(None,)]
    got = {r.word: tuple(r)[1:] for r in spelling.group_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert got == {
        "color": (None, "color", 90, 3, None), "colour": ("color", "color", 40, 1, 90), "colors": ("color", "color", 20, 3, 90),
        "collors": ("colors", "color", 9, 1, 20), "colorz": ("color", "color", 10, 2, 90), "Ábcde": (None, "Ábcde", 3, 0, None)}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Ab cÀ×É don't x2y"), (2, None), (3, "")], TEXTS)
    assert [r.word for r in spelling.text_words(docs).collect()] == ["ab", "cÀ×É", "don", "t", "x", "y"]


def test_packing_places_every_token(odd_docs):
    size = 50
    rows = [r.asDict() for r in packing.pack_documents(odd_docs, default_tokenizer_file("word_bpe_49k.json"), size).collect()]
    tokenizer = Tokenizer.from_file(default_tokenizer_file("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    want = Counter()
    for doc_id, text in odd_texts():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for n, start in enumerate(range(0, len(ids), size)):
            part = ids[start : start + size]
            want[doc_id, n, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == want
    _assert_gapless(((r["sequence_id"], r["offset"], r["length"]) for r in rows), size)


def _assert_gapless(placed, size: int) -> int:
    sequences = defaultdict(list)
    for sequence, offset, length in placed:
        sequences[sequence].append((offset, length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    return len(sequences)


@pytest.mark.parametrize("seed", range(6))
def test_plan_is_best_fit_decreasing(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(3 + seed / 2, 1, 3000).astype(int) + 1, 400)
    histogram = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
    slots = packing.plan(histogram, 400)
    placed, seen = [], Counter()
    for s in slots:
        assert seen[s.length] == s.rank
        seen[s.length] += s.count
        placed += [(s.sequence + k // s.each, s.offset + k % s.each * s.length, s.length) for k in range(s.count)]
    assert seen == histogram
    spaces = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [i for i, space in enumerate(spaces) if space >= length]
        if fitting:
            spaces[min(fitting, key=spaces.__getitem__)] -= length
        else:
            spaces.append(400 - length)
    assert _assert_gapless(placed, 400) == len(spaces)

"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the well-formed ones. A skip-chain conditional random field adds those
that the patterns miss, such as a card number with a wrong digit. Its nodes are the words
with a digit or ``@``, where an address or a long number inside a word is a node of its own;
neighbouring nodes share a potential, and so do nodes that repeat or resemble each other
anywhere in a document. Loopy message passing over these links makes a document's labels
consistent. The field learns from what the patterns find in a sample of the documents. What
narrowly fails a pattern says little about being personal data, and counts less there.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.llm.frames import corpus_table, sample_texts, with_text_results

KINDS = ["email", "ip", "card", "phone"]
#: The field learns from this many passages at most, each of so many nodes at most, out of
#: about as many distinct texts.
TRAIN_PASSAGES, PASSAGE_NODES = 20_000, 100
#: Weight in training of what narrowly fails a pattern. One random number in ten passes as a
#: card number; at a third, those stay unlabelled, and mistyped numbers among real ones don't.
NEAR_MISS_WEIGHT = 1 / 3

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+")
_MARK = re.compile(r"[0-9@]")
_PIECE = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]*+@[A-Za-z0-9.@-]*+|\+?[0-9](?:[().-]{0,2}+[0-9]){8,}+")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(d * 2 - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind as listed and then start; ``(kind, start,
    end)`` in code points. Takes time in proportion to the text."""
    if not _MARK.search(text):
        return []
    found: list[Span] = []
    done = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            done = m.end()
            found.append(("email", start, done))
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) < 256 for p in parts):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def written(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


_BUCKETS, _NEXT, _ALIKE = 1 << 12, 0, 1
_DIGITS, _LETTERS, _PLAIN = re.compile("[0-9]+"), re.compile(r"[^\W\d_]+"), re.compile(r"[^a-z0-9@]+")
_EDGE = ".,;:!?\"'#*$%&|<>"


def _nodes(text: str) -> list[tuple[int, int]]:
    """Where the words with a digit or ``@`` stand, cut around addresses and long numbers."""
    nodes = []
    for word in _WORD.finditer(text) if _MARK.search(text) else []:
        at, end = word.span()
        for piece in _PIECE.finditer(text, at, end):
            if _MARK.search(text, at, piece.start()):
                nodes.append((at, piece.start()))
            nodes.append(piece.span())
            at = piece.end()
        if _MARK.search(text, at, end):
            nodes.append((at, end))
    return nodes


def _features(word: str, before: str, close: bool) -> list[int]:
    """Buckets for a node's shape and what stands before it."""
    shape = _LETTERS.sub("a", _DIGITS.sub(lambda m: f"9{len(m[0])}", word.strip(_EDGE)))
    seen = [f"shape {shape}", f"digits {sum(map(str.isdigit, word))}", f"before {before}",
            f"near {close}", f"coarse {_DIGITS.sub('9', shape)}"]
    return [zlib.crc32(s.encode("utf-8", "replace")) % _BUCKETS for s in seen]


def _near_misses(text: str) -> list[tuple[int, int]]:
    """Where something has the form of a card number, IP address or e-mail address, whether
    or not its digits, parts or domain are right."""
    cards = [m.span() for m in _CARD.finditer(text) if 13 <= sum(c in "0123456789" for c in m[0]) <= 19]
    return cards + [m.span() for p in (_IP, _PIECE) for m in p.finditer(text) if p is _IP or "@" in m[0]]


@dataclass
class _Graph:
    """Nodes of some texts, and the links between them."""

    text: np.ndarray
    spans: list[tuple[int, int]]
    features: np.ndarray
    links: np.ndarray  # rows of (node, node, kind of link)
    label: np.ndarray  # 0 for none, else 1 + the kind that a pattern found there


def _graph(texts: list[str], found: list[list[Span]]) -> _Graph:
    owner, spans, features, links, label = [], [], [], [], []
    for i, text in enumerate(texts):
        by_place = sorted((start, end, KINDS.index(kind) + 1) for kind, start, end in found[i])
        alike: dict[str, int] = {}
        at, last, before = 0, 0, ""
        for start, end in _nodes(text):
            here, word = len(spans), text[start:end]
            while at < len(by_place) and by_place[at][1] <= start:
                at += 1
            label.append(by_place[at][2] if at < len(by_place) and by_place[at][0] < end else 0)
            inside = start > last and not text[start - 1].isspace()  # the word began before the node
            between = text[last:start].rsplit(None, 1 + inside)
            close = bool(alike) and start - last < 3
            features.append(_features(word, between[-1 - inside] if len(between) > inside else before, close))
            if close:
                links.append((here - 1, here, _NEXT))
            name = _PLAIN.sub("", word.lower())
            if name in alike:
                links.append((alike[name], here, _ALIKE))
            alike[name] = here
            owner.append(i)
            spans.append((start, end))
            last, before = end, word
    return _Graph(np.array(owner, int), spans, np.array(features, int).reshape(-1, 5),
                  np.array(links, int).reshape(-1, 3), np.array(label, int))


def _normal(scores: np.ndarray) -> np.ndarray:
    """Log probabilities along the last axis."""
    scores = scores - scores.max(axis=-1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=-1, keepdims=True))


@dataclass
class PersonalDataModel:
    """Potentials of the field: by feature and label, and by kind of link and two labels."""

    single: np.ndarray
    pair: np.ndarray

    def labels(self, graph: _Graph) -> np.ndarray:
        """The most likely label of each node, by loopy sum-product message passing. Each
        text's messages stop by themselves, so its labels don't depend on other texts."""
        own = self.single[graph.features].sum(axis=1)
        if len(graph.links):
            one, other, kind = graph.links.T
            source, target = np.concatenate([one, other]), np.concatenate([other, one])
            weight = np.concatenate([self.pair[kind], self.pair[kind].transpose(0, 2, 1)])
            back = np.roll(np.arange(len(source)), len(one))
            message = np.zeros((len(source), own.shape[1]))
            text = graph.text[source]
            moving = np.ones(text.max() + 1, bool)
            for _ in range(50):
                belief = own.copy()
                np.add.at(belief, target, message)
                leaving = (belief[source] - message[back])[:, :, None] + weight
                high = leaving.max(axis=1)
                new = _normal(high + np.log(np.exp(leaving - high[:, None]).sum(axis=1)))
                going = moving[text]
                changed = going & (np.abs(new - message).max(axis=1) >= 1e-3)
                message[going] = (message[going] + new[going]) / 2
                moving = np.bincount(text[changed], minlength=len(moving)) > 0
                if not moving.any():
                    break
            np.add.at(own, target, message)
        return own.argmax(axis=1)


def fit(graph: _Graph, weight: np.ndarray, epochs: int = 60) -> PersonalDataModel:
    """Maximises the pseudo-likelihood: each label given its node and its neighbours, by the
    nodes' weights."""
    size = len(KINDS) + 1
    single, pair = np.zeros((_BUCKETS, size)), np.zeros((2, size, size))
    grown = [np.full_like(single, 1e-6), np.full_like(pair, 1e-6)]
    one, other, kind = graph.links.T
    target = np.eye(size)[graph.label]
    for _ in range(epochs if len(target) else 0):
        scores = single[graph.features].sum(axis=1)
        np.add.at(scores, one, pair[kind, :, graph.label[other]])
        np.add.at(scores, other, pair[kind, graph.label[one], :])
        error = (target - np.exp(_normal(scores))) * weight[:, None]
        slope = [-1e-2 * single, -1e-2 * pair]
        np.add.at(slope[0], graph.features, error[:, None, :])
        np.add.at(slope[1], (kind, slice(None), graph.label[other]), error[one])
        np.add.at(slope[1], (kind, graph.label[one]), error[other])
        for weights, step, seen in zip((single, pair), slope, grown, strict=True):
            seen += step**2
            weights += 0.3 * step / np.sqrt(seen)
    return PersonalDataModel(single, pair)


def _passages(texts: pa.Array) -> dict[str, list]:
    """Each text's graph in passages of up to ``PASSAGE_NODES`` nodes, with their links,
    labels and weights in training."""
    rows = []
    for text in texts.to_pylist():
        graph = _graph([text], [pattern_spans(text)])
        unsure = np.zeros(len(text) + 1, int)
        for start, end in _near_misses(text):
            unsure[start] += 1
            unsure[end] -= 1
        unsure = np.cumsum(unsure) > 0
        weights = [NEAR_MISS_WEIGHT if not known and unsure[start:end].any() else 1.0
                   for known, (start, end) in zip(graph.label.tolist(), graph.spans, strict=True)]
        passages = []
        for at in range(0, len(weights), PASSAGE_NODES):
            to = at + PASSAGE_NODES
            first, end = np.searchsorted(graph.links[:, 1], [at, to])  # links are in their second node's order
            links = graph.links[first:end] - [at, at, 0]
            passages.append({
                "features": graph.features[at:to].ravel().tolist(), "labels": graph.label[at:to].tolist(),
                "weights": weights[at:to], "links": links[links[:, 0] >= 0].ravel().tolist()})
        rows.append(passages)
    return {"passages": rows}


def train_model(docs: DataFrame) -> PersonalDataModel:
    """Learns from a sample of the texts' passages; see ``TRAIN_PASSAGES``."""
    chosen = sample_texts(docs.where(F.col("text").rlike("[0-9@]")), TRAIN_PASSAGES)
    fields = "passages array<struct<features: array<int>, labels: array<int>, weights: array<double>, links: array<int>>>"
    rows = with_text_results(chosen, ["draw"], "found", fields, lambda: _passages)
    rows = rows.select("draw", F.posexplode("found.passages").alias("place", "passage"))
    rows = rows.orderBy(F.xxhash64("draw", "place"), "draw", "place").limit(TRAIN_PASSAGES).select("passage.*").toArrow()
    flat = {name: rows.column(name).combine_chunks() for name in rows.column_names}
    values = {name: column.flatten().to_numpy(zero_copy_only=False) for name, column in flat.items()}
    sizes = {name: column.value_lengths().to_numpy(zero_copy_only=False) for name, column in flat.items()}
    links = values["links"].reshape(-1, 3).astype(int)
    links[:, :2] += np.repeat(np.cumsum(sizes["labels"]) - sizes["labels"], sizes["links"] // 3)[:, None]
    graph = _Graph(np.zeros(0, int), [], values["features"].reshape(-1, 5), links, values["labels"])
    return fit(graph, values["weights"])


def all_spans(texts: list[str], model: PersonalDataModel) -> tuple[list[list[Span]], list[list[Span]]]:
    """What the patterns find in each text, and that with what the field adds. Added spans
    are nodes, or neighbours with one label, that no pattern's span touches."""
    base = [pattern_spans(t) for t in texts]
    graph = _graph(texts, base)
    spans = [list(b) for b in base]
    if len(graph.label):
        added: tuple[int, int, int, int] | None = None
        for i, label in enumerate(np.where(graph.label == 0, model.labels(graph), 0).tolist()):
            if not label:
                continue
            owner, (start, end) = graph.text[i], graph.spans[i]
            word = texts[owner][start:end]
            end = start + len(word.rstrip(_EDGE))
            start += len(word) - len(word.lstrip(_EDGE))
            if added and added[0] == owner and added[3] == label and start - added[2] < 2:
                spans[owner].pop()
                start = added[1]
            added = (owner, start, end, label)
            spans[owner].append((KINDS[label - 1], start, end))
    return base, [sorted(s, key=lambda x: (KINDS.index(x[0]), x[1])) for s in spans]


def with_personal_data(docs: DataFrame, keep: list[str], into: str, model: PersonalDataModel) -> DataFrame:
    """The ``keep`` columns and a struct ``into``: ``base`` and ``spans`` as written by
    ``written``, and ``masked``, the text with ``<kind>`` in place of each span. A null
    text has no spans and stays null."""
    def setup():
        def find(texts: pa.Array) -> dict[str, list]:
            values = [t or "" for t in texts.to_pylist()]
            base, spans = all_spans(values, model)
            masked = [mask(t, s) for t, s in zip(values, spans, strict=True)]
            return {"base": list(map(written, base)), "spans": list(map(written, spans)),
                    "masked": [m if known else None for m, known in zip(masked, texts.is_valid().to_pylist(), strict=True)]}

        return find

    return with_text_results(docs, keep, into, "base string, spans string, masked string", setup)


def mask(text: str, spans: list[Span]) -> str:
    """The text with ``<kind>`` for each span; overlapping spans become one."""
    parts, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of what the patterns find by kind
    (``n_email`` ...), a digest of those spans (``base_sha256``), and all ``spans``."""
    docs = corpus_table(spark, folder, "documents")
    found = with_personal_data(docs, ["doc_id"], "found", train_model(docs)).select("doc_id", "found.base", "found.spans")
    count = lambda kind: F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")


def mask_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text`` and ``n_chars`` adjusted; the
    other columns stay as they are."""
    # The other columns travel as one, so their names can't clash with any used here.
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "text")
    found = with_personal_data(whole, ["document"], "found", train_model(docs))
    text = F.col("found.masked")
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("document.n_chars").isNotNull(), F.length(text)).cast(docs.schema["n_chars"].dataType)
    return found.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])

"""Language identification by character n-grams.

A multinomial logistic regression over hashed TF-IDF weights of character pairs and
triples, trained by follow-the-regularised-leader with L1 and L2 penalties, so that most
weights are zero. Document frequencies come from all labelled texts, weights from a sample
of each language. A temperature fitted on documents that training did not see turns its
scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.llm import words
from subfunnel.llm.frames import corpus_table, sample_texts, with_text_results

#: Distinct training texts per language, about; bounds what the driver trains on.
TRAIN_PER_LANGUAGE = 800
BUCKETS = 1 << 15
UNKNOWN = "und"
_EPOCHS, _RATE, _SMOOTH, _L1, _L2 = 6, 0.5, 1.0, 0.02, 0.01


def _ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every pair and triple of characters, and the number per text. Words of
    different texts never mix; a line break stands around each text."""
    joined = "\n" + "\n".join(texts)  # every text of n characters begins n + 1 pairs
    chars = np.frombuffer((joined + "\n\n").encode("utf-32-le", "replace"), np.uint32)
    pairs = chars[:-2] * np.uint32(0x9E3779B1) + chars[1:-1]
    third = np.where(chars[1:-1] == ord("\n"), np.uint32(ord("\n")), chars[2:])  # never sees past a line break
    triples = (pairs * np.uint32(0x85EBCA77) + third) * np.uint32(0xC2B2AE3D)
    pairs = pairs * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - (BUCKETS.bit_length() - 1))
    return np.stack([pairs >> shift, triples >> shift]), np.array([len(t) + 1 for t in texts])


def _lower(texts: pa.Array) -> list[str]:
    return [(t or "").lower() for t in texts.to_pylist()]


def _vectors(texts: pa.Array) -> dict[str, list]:
    """Buckets of each text and the share of its n-grams that each holds."""
    grams, counts = _ngrams(_lower(texts))
    ends = np.cumsum(counts)
    buckets, shares = [], []
    for start, end in zip(ends - counts, ends, strict=True):
        found, n = np.unique(grams[:, start:end], return_counts=True)
        buckets.append(found.astype(np.int32))
        shares.append((n / n.sum()).astype(np.float32))
    return {"buckets": buckets, "shares": shares}


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of the partition hold each bucket; -1 stands for all texts."""
    holding, texts = np.zeros(BUCKETS, np.int64), 0
    for batch in words.chunks(batches, 0):
        grams, counts = _ngrams(_lower(batch.column(0)))
        ends = np.cumsum(counts)
        for start, end in zip(ends - counts, ends, strict=True):
            held = np.zeros(BUCKETS, bool)
            held[grams[:, start:end]] = True
            holding += held
        texts += len(counts)
    found = np.flatnonzero(holding)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(found, -1)), pa.array(np.append(holding[found], texts))], ["bucket", "texts"])


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """IDF of every bucket over all rows of ``texts``, whose only column is ``text``."""
    counts = texts.mapInArrow(_count_texts, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    rows = counts.toArrow()  # at most one row for each bucket
    holding = np.zeros(BUCKETS + 1)
    holding[rows.column("bucket").to_numpy()] = rows.column("texts").to_numpy()
    return np.log((1 + holding[-1]) / (1 + holding[:-1])) + 1


@dataclass
class LanguageModel:
    """``weights`` has a row per bucket and a column per language, IDF and temperature
    included."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray | list]:
        """Most likely language and its probability; ``und`` with 0 for a null text or
        one without a letter."""
        lowered = _lower(texts)
        grams, counts = _ngrams(lowered)
        starts = np.cumsum(counts) - counts
        total = sum(np.add.reduceat(self.weights[g], starts, axis=0, dtype=np.float64) for g in grams[:, : counts.sum()])
        scores = total / (2 * counts[:, None]) + self.bias
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        best = scores.argmax(axis=1)
        known = np.array([any(map(str.isalpha, t)) for t in lowered])
        return {
            "language": [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)],
            "probability": np.where(known, odds.max(axis=1) / odds.sum(axis=1), 0.0),
        }


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def fit(labels: list[str], buckets: list[np.ndarray], shares: list[np.ndarray], idf: np.ndarray) -> LanguageModel:
    """Trains on four fifths of the given documents and calibrates on the rest."""
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    values = [s * idf[b] for b, s in zip(buckets, shares, strict=True)]
    scale = len(values) / sum(np.linalg.norm(v) for v in values)

    order = np.random.default_rng(7).permutation(len(labels))
    held, train = order[::5], np.setdiff1d(order, order[::5]) if len(order) > 5 else order
    shape = (BUCKETS + 1, len(languages))  # the last row is the bias
    z, squares = np.zeros(shape), np.zeros(shape)

    def weights(rows: np.ndarray | slice) -> np.ndarray:
        at, n = z[rows], squares[rows]
        return -np.sign(at) * np.maximum(np.abs(at) - _L1, 0) / ((_SMOOTH + np.sqrt(n)) / _RATE + _L2)

    rng = np.random.default_rng(8)
    for _ in range(_EPOCHS):
        for i in rng.permutation(train):
            rows = np.append(buckets[i], BUCKETS)
            x = np.append(values[i] * scale, 1.0)
            w = weights(rows)
            error = _softmax(x @ w)
            error[target[i]] -= 1
            gradient = x[:, None] * error
            grown = squares[rows] + gradient**2
            z[rows] += gradient - (np.sqrt(grown) - np.sqrt(squares[rows])) / _RATE * w
            squares[rows] = grown

    final = weights(slice(None))
    scores = np.stack([(values[i] * scale) @ final[buckets[i]] + final[-1] for i in held])
    heats = np.geomspace(0.02, 20, 60)
    loss = [-np.log(_softmax(scores / h)[np.arange(len(held)), target[held]] + 1e-12).mean() for h in heats]
    heat = heats[int(np.argmin(loss))]
    table = final[:-1] * (idf * scale / heat)[:, None]
    return LanguageModel(languages, table.astype(np.float32), final[-1] / heat)


def train_language_model(docs: DataFrame) -> LanguageModel | None:
    """A model from the documents' ``text`` and ``lang``, or None without any labelled
    text. Rows where either is null are left out. Learns weights from about
    ``TRAIN_PER_LANGUAGE`` distinct texts of each language."""
    labelled = docs.where("lang is not null and text is not null")
    chosen = sample_texts(labelled, TRAIN_PER_LANGUAGE, "lang")
    vectors = with_text_results(chosen, ["lang", "draw"], "grams", "buckets array<int>, shares array<float>", lambda: _vectors)
    rows = vectors.toArrow().sort_by([("lang", "ascending"), ("draw", "ascending")])
    if not rows.num_rows:
        return None
    grams = rows.column("grams").combine_chunks()
    buckets, shares = ([x.values.to_numpy() for x in grams.field(name)] for name in ("buckets", "shares"))
    return fit(rows.column("lang").to_pylist(), buckets, shares, inverse_frequencies(labelled.select("text")))


def identify_languages(docs: DataFrame, model: LanguageModel | None, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``language`` and ``probability`` of every whole text."""
    def setup():
        if model is None:
            return lambda texts: {"language": [UNKNOWN] * len(texts), "probability": [0.0] * len(texts)}
        return model.predict

    found = with_text_results(docs, keep, "prediction", "language string, probability double", setup)
    return found.select(*keep, "prediction.*")


def held_out_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that saw four of five of them:
    ``doc_id``, ``held_out`` (not trained on), ``lang_pred``, ``score``. A document without
    an id isn't held out; a null text, or one without letters, is ``und`` with score 0."""
    docs = corpus_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    found = identify_languages(docs, model, ["doc_id"])
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("probability").alias("score"))

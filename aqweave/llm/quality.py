"""Quality classifier: a linear model over n-grams of words and word shapes, scaled by Naive Bayes.

A word's shape says how it is written (case, marks, digits, length, whether it
repeats the word before), so the model judges the form of a text in every
language; the words themselves, without case and marks, let it judge the wording.
A text is described by which n-grams of shapes and of words it holds.  Each
n-gram's indicator is scaled by the logarithm of how much likelier the n-gram is
in good texts than in bad ones, and a linear model with hinge loss is fitted to
the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqweave.llm.batches import lists, slices, utf8
from aqweave.llm.words import mixed, stretch_hashes, words_of

SHAPES = 1 << 16
WORDS = 1 << 18
FEATURES = SHAPES + WORDS
SAMPLE = 20_000


def _classes() -> np.ndarray:
    kinds = np.full(256, 4, np.uint8)  # other marks
    for kind, chars in ((1, b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 256))), (2, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (3, b"0123456789"), (0, b".,;:?")):
        kinds[list(chars)] = kind
    return kinds


_CLASS = _classes()
#: A value for each letter, the same in either case, and digit; marks count for nothing.
_LETTER = np.where(np.isin(_CLASS, (1, 2, 3)), np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64), np.uint64(0))[list(bytes(range(256)).lower())]


def ngrams(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text's word shapes (one to three words) and words (one or two), and how many each text has."""
    words = words_of(texts)
    n = len(words.starts)
    if not n:
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    kinds, length, hashes = _CLASS[words.buffer], words.ends - words.starts, words.hashes()
    again = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (words.of[1:] == words.of[:-1])))
    shape = kinds[words.starts].astype(np.uint64)
    for part, size in ((kinds[np.minimum(words.starts + 1, words.ends - 1)], 5), (kinds[np.maximum(words.ends - 2, words.starts)], 5), (kinds[words.ends - 1], 5), (np.minimum(length.astype(np.uint64) // 4, 5), 6), (again, 2)):
        shape = shape * np.uint64(size) + part.astype(np.uint64)
    grams, of = [mixed(shape + np.uint64(1)) % np.uint64(SHAPES)], [words.of]
    code = shape + np.uint64(1)
    for k in (1, 2):
        code = code[:-1] * np.uint64(1 << 20) + shape[k:] + np.uint64(1)
        same = words.of[k:] == words.of[:-k]
        grams.append(mixed(code)[same] % np.uint64(SHAPES))
        of.append(words.of[:-k][same])
    opening = (_LETTER[words.buffer[words.starts]] == 0) & (length > 1)  # a mark before the word, such as a quote
    word = stretch_hashes(_LETTER[words.buffer], words.starts + opening, words.ends)
    same = words.of[1:] == words.of[:-1]
    for code, text in ((word, words.of), (mixed(word[:-1] * np.uint64(3) + word[1:])[same], words.of[1:][same])):
        grams.append(code % np.uint64(WORDS) + np.uint64(SHAPES))
        of.append(text)
    keys = np.unique(np.concatenate(of) * FEATURES + np.concatenate(grams).astype(np.int64))
    return (keys % FEATURES).astype(np.int32), np.bincount(keys // FEATURES, minlength=len(texts))


@dataclass
class QualityModel:
    """``weights`` per n-gram, for texts scaled to length one; ``slope`` and ``offset`` turn margins into scores."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margins(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0.0], np.cumsum(self.weights[grams])))
        ends = np.cumsum(counts)
        return (sums[ends] - sums[ends - counts]) / np.sqrt(np.maximum(counts, 1)) + self.bias

    def scores(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(grams, counts) + self.offset, -30, 30)))


def fit(grams: list[np.ndarray], good: np.ndarray, cost: float = 1.0, epochs: int = 12) -> QualityModel:
    """Fit the model; with one class only, or no rows, every text gets that class's share as its score."""
    y, share = np.where(good, 1.0, -1.0), (good.sum() + 1) / (len(good) + 2)
    ratio = np.zeros(FEATURES)
    if 0 < good.sum() < len(good):
        present = np.ones((2, FEATURES))
        for g, k in zip(grams, good):
            present[int(k), g] += 1
        ratio = np.log(present[1] / present[1].sum()) - np.log(present[0] / present[0].sum())
    else:
        return QualityModel(ratio, 0.0, 0.0, float(np.log(share / (1 - share))))
    rows = [(ratio[g] / np.sqrt(max(len(g), 1))).astype(np.float32) for g in grams]
    norms = np.array([r @ r + 1.0 for r in rows])
    limit = cost * len(y) / (2 * np.where(good, good.sum(), (~good).sum()))  # both classes weigh the same
    w, bias, alpha, order = np.zeros(FEATURES), 0.0, np.zeros(len(y)), np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(y)):
            gap = y[i] * (w[grams[i]] @ rows[i] + bias) - 1
            new = min(max(alpha[i] - gap / norms[i], 0.0), limit[i])
            if step := (new - alpha[i]) * y[i]:
                w[grams[i]] += step * rows[i]
                bias += step
                alpha[i] = new
    margins = np.array([w[g] @ r + bias for g, r in zip(grams, rows)])
    slope, offset = _logistic(margins, good)
    return QualityModel(w * ratio, bias, slope, offset)


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make 1 / (1 + exp(-slope * margin - offset)) the share of good texts (Newton steps)."""
    x, beta = np.stack([margins, np.ones(len(margins))]), np.zeros(2)
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(beta @ x, -30, 30)))
        beta += np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + 1e-6 * np.eye(2), x @ (target - p))
    return float(beta[0]), float(beta[1])


def train_quality_model(docs: DataFrame, labels: DataFrame, learn_from: Column, sample: int = SAMPLE) -> QualityModel:
    """Fit the model to at most ``sample`` labelled documents, chosen by the hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); only its rows for
    which ``learn_from``, a condition on ``doc_id``, holds are used.  Rows
    without an id or label are left out, and so are ids with two labels.
    """
    known = (
        labels.where(learn_from).where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.min("quality").alias("_low"), F.max("quality").alias("_high"))
        .where("_low = _high").select("doc_id", F.col("_low").alias("quality"))
        .orderBy(F.xxhash64("doc_id")).limit(sample)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams, counts = ngrams(utf8(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), lists(grams, counts)], names=["doc_id", "quality", "grams"])

    rows = (
        docs.select(F.col("doc_id"), "text").join(F.broadcast(known), "doc_id")
        .select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
        .mapInArrow(features, "doc_id long, quality int, grams array<int>")
        .dropDuplicates(["doc_id"]).orderBy("doc_id")
        .toLocalIterator()
    )
    grams, good = [], []
    for row in rows:
        grams.append(np.array(row["grams"], np.int32))
        good.append(row["quality"] == 1)
    return fit(grams, np.array(good, bool))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``docs`` and ``quality_score`` from 0 (bad) to 1 (good), from the whole text.

    Null and empty texts have no n-grams and get the score of the model's bias.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.scores(*ngrams(utf8(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "quality_score"])

    docs = docs.drop("quality_score")
    return docs.mapInArrow(score, T.StructType([*docs.schema]).add("quality_score", "double"))

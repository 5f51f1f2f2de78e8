"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts (the four bytes before, the three before, and
so on down to none) counts which bytes follow.  A byte unseen in its context escapes
to the next shorter one, at a cost that grows with how often that context met
something new (method C).  Only contexts that occur are kept.  Once all training text
is counted the statistics are frozen, so the cost in bits of any byte after any
others is fixed, and a text's code length under each language is a sum of such costs.
The shortest code names the language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqweave.llm.batches import slices, utf8

NO_LANGUAGE = "und"
_ASCII_LETTER = re.compile(b"[A-Za-z]")
COUNTS = "lang string, gram long, n long"

#: Bytes as the trees see them: a to z in either case, one value for digits, one for white space and marks, and each byte of a non-ASCII character.
_FOLD = bytes(
    b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x30 if 0x30 <= b <= 0x39 else 0x20 for b in bytes(range(256)).lower()
)


def _grams(texts: list[bytes | None], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``depth`` before it as one number, and each text's length; a text starts as if after white space."""
    texts, gap = [t or b"" for t in texts], b" " * depth
    s = np.frombuffer(_FOLD, np.uint8)[np.frombuffer(gap + gap.join(texts), np.uint8)]
    codes = np.zeros(len(s) - depth, np.int64)
    for k in range(depth + 1):
        codes = codes << 8 | s[k : k + len(codes)]
    lengths = np.array([len(t) for t in texts], np.int64)
    inside = np.ones(len(codes), bool)
    ends = (np.cumsum(lengths + depth) - depth)[:-1]
    inside[(ends[:, None] + np.arange(depth)).ravel()] = False  # the white space between texts
    return codes[inside], lengths


def _has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


@dataclass
class Order:
    """What contexts of one length say: bits for each known gram (a context and the byte after it), and for an escape from each context, per language."""

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape: np.ndarray


def _rows(known: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each sought number is among the sorted ``known`` ones, and which are there."""
    at = np.searchsorted(known, sought).clip(max=len(known) - 1)
    return at, known[at] == sought


@dataclass
class LanguageModel:
    """Frozen statistics of each language, from no context to the longest."""

    languages: list[str]
    orders: list[Order]

    @property
    def depth(self) -> int:
        return len(self.orders) - 1

    def bits(self, grams: np.ndarray, length: int) -> np.ndarray:
        """Cost of each gram's last byte after the ``length`` before it, per language."""
        if length < 0:
            return np.full((len(grams), len(self.languages)), 8.0)
        order = self.orders[length]
        at, known = _rows(order.grams, grams)
        cost, new = order.bits[at], ~known
        context, seen = _rows(order.contexts, grams[new] >> 8)
        cost[new] = np.where(seen[:, None], order.escape[context], 0) + self.bits(grams[new] & (1 << 8 * length) - 1, length - 1)
        return cost

    def code_lengths(self, texts: list[bytes | None]) -> np.ndarray:
        """Bits needed for each text (rows) in each language (columns)."""
        codes, lengths = _grams(texts, self.depth)
        sums, full = np.zeros((len(texts), len(self.languages))), np.flatnonzero(lengths)
        if len(full):
            grams, of = np.unique(codes, return_inverse=True)
            starts = (np.cumsum(lengths) - lengths)[full]
            for k, bits in enumerate(self.bits(grams, self.depth).T):
                sums[full, k] = np.add.reduceat(bits[of], starts, dtype=np.float64)
        return sums


def freeze(counts: pa.Table, depth: int) -> LanguageModel:
    """The model for counts of each byte with the ``depth`` before it: columns ``lang``, ``gram`` and ``n``."""
    lang, gram, n = (counts.column(c).to_numpy() for c in ("lang", "gram", "n"))
    languages, of = np.unique(lang.astype(str), return_inverse=True)
    model = LanguageModel(languages.tolist(), [])
    for length in range(depth + 1 if len(gram) else 0):
        grams, at = np.unique(gram & (1 << 8 * (length + 1)) - 1, return_inverse=True)
        seen = np.zeros((len(grams), len(languages)))
        np.add.at(seen, (at, of), n)
        contexts, context = np.unique(grams >> 8, return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, context, seen)
        np.add.at(kinds, context, seen > 0)
        escape = np.where(total > 0, np.log2((total + kinds).clip(min=1)) - np.log2(kinds.clip(min=1)), 0)
        bits = np.where(seen > 0, np.log2((total + kinds).clip(min=1))[context] - np.log2(seen.clip(min=1)), escape[context] + model.bits(grams & (1 << 8 * length) - 1, length - 1))
        model.orders.append(Order(grams, bits.astype(np.float32), contexts, escape.astype(np.float32)))
    return model


def count_bytes(docs: DataFrame, depth: int) -> DataFrame:
    """How often each byte follows the ``depth`` before it in all texts of each language: ``lang``, ``gram``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in slices(batches):
            langs, texts = batch.column("lang").to_pylist(), utf8(batch.column("text"))
            for lang in set(langs):
                codes, _ = _grams([t for t, k in zip(texts, langs) if k == lang], depth)
                grams, n = np.unique(codes, return_counts=True)
                if lang in totals:
                    grams, at = np.unique(np.concatenate([totals[lang][0], grams]), return_inverse=True)
                    n = np.bincount(at, np.concatenate([totals[lang][1], n])).astype(np.int64)
                totals[lang] = grams, n
        for lang, (grams, n) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], names=["lang", "gram", "n"])

    return docs.select("lang", "text").mapInArrow(count, COUNTS).groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train_language_model(docs: DataFrame, depth: int = 4, rarest: float = 1e-7) -> LanguageModel:
    """Count all texts of ``docs`` (``lang``, ``text``) and freeze the statistics.

    Rows without a language or text are left out.  ``depth`` is the number of
    preceding bytes that the longest context has, from 0 to 6.  The counts come to
    the driver.  What makes up less than ``rarest`` of a language's bytes is left
    to shorter contexts, so their number depends on the languages and not on the
    amount of text.
    """
    counts = count_bytes(docs.where("lang is not null and text is not null"), depth)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))  # one row per language
    kept = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= F.col("total") * rarest)
    return freeze(kept.select("lang", "gram", "n").toArrow(), depth)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs``, with ``lang_pred`` and its ``lang_score`` from 0 to 1, from the whole text.

    The score is the language's share of belief, by code length per letter
    over at most 64 letters, so that it stays comparable between short and long
    texts.  A text that is null or has no letter gets ``und`` and 0, and so does
    every text if the model knows no language.  Ties go to the first language
    in alphabetical order.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = utf8(batch.column("text"))
            lengths = np.array([len(t or b"") for t in texts])
            lettered = np.array([bool(t) and _has_letter(t) for t in texts]) & (len(model.languages) > 0)
            names, scores = np.full(len(lengths), NO_LANGUAGE, object), np.zeros(len(lengths))
            if lettered.any():
                bits = model.code_lengths(texts)
                bits = (bits - bits.min(1, keepdims=True)) * np.minimum(1, 64 / np.maximum(lengths, 1))[:, None]
                names[lettered] = np.array(model.languages, object)[bits.argmin(1)][lettered]
                scores[lettered] = (1 / np.exp2(-bits).sum(1))[lettered]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)], names=[*batch.schema.names, "lang_pred", "lang_score"])

    docs = docs.drop("lang_pred", "lang_score")
    return docs.mapInArrow(identify, T.StructType([*docs.schema]).add("lang_pred", "string").add("lang_score", "double"))

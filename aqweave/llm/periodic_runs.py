"""Find stretches of text that repeat with a period, such as looping lines or filler.

Candidates lie on a harmonic grid: a run of at least four periods p covers some
multiple of 2p together with the word p further on, and these two places agree for
more than p words.  Few places pass a look at a few words; how far the others agree,
forwards and backwards, is read from structures built for their texts alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqweave.llm.batches import slices, utf8
from aqweave.llm.common_extensions import PERIOD, CommonExtensions, equal_values

PERIODS = 4
SHORTEST = 6
PAIRS_AT_ONCE = 2_000_000
RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _shortest_run(period: np.ndarray) -> np.ndarray:
    return np.maximum(SHORTEST, PERIODS * period)


def _grid(first: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places to look at in sequences that start at ``first``: the sequence's number, the place and the period."""
    most = np.where(sizes >= SHORTEST, sizes // PERIODS, 0)
    of = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(of)) - np.repeat(np.cumsum(most) - most, most) + 1
    looks = -(-(sizes[of] - period) // (2 * period))
    upto = np.cumsum(looks)
    cuts = [0, *np.flatnonzero(np.diff(upto // PAIRS_AT_ONCE)) + 1, len(of)]
    for a, b in zip(cuts, cuts[1:]):
        n = looks[a:b]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        p = np.repeat(period[a:b], n)
        yield np.repeat(of[a:b], n), np.repeat(first[of[a:b]], n) + 2 * p * nth, p


def find_runs(sequences: list[np.ndarray]) -> list[np.ndarray]:
    """For each sequence of numbers from 0 on, its runs as rows of start, length and smallest period, by start and period.

    A run keeps its period for four periods and six values at least, and no
    neighbouring value extends it.
    """
    def joined(some: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Sequences one after the other, each behind a number of its own, and where each starts."""
        own = 1 + max((int(sequences[k].max(initial=0)) for k in some), default=0)
        values = np.concatenate([part for nth, k in enumerate(some) for part in ([own + nth], sequences[k])]) if some else np.zeros(0, int)
        sizes = np.array([len(sequences[k]) + 1 for k in some], np.int64)
        return values, np.cumsum(sizes) - sizes + 1

    values, first = joined(list(range(len(sequences))))
    sizes = np.array([len(s) for s in sequences], np.int64)
    ended = np.concatenate([values, -1 - np.arange(2 * PERIOD)])
    found = []
    for of, at, period in _grid(first, sizes):
        likely = np.flatnonzero(values[at] == values[at + period])
        need = (_shortest_run(period) - 3 * period + 1)[likely].clip(max=PERIOD)
        likely = likely[equal_values(ended, at[likely], (at + period)[likely], need) == need]
        found.append(np.stack([of[likely], at[likely] - first[of[likely]], period[likely]], 1))
    found = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    results = [np.zeros((0, 3), np.int64)] * len(sequences)
    if not len(found):
        return results

    some, of = np.unique(found[:, 0], return_inverse=True)
    values, first = joined(some.tolist())
    at, period = first[of] + found[:, 1], found[:, 2]
    after = CommonExtensions(values).length(at, at + period)
    before = CommonExtensions(values[::-1]).length(len(values) - at, len(values) - at - period)
    start, length = at - before - first[of], before + period + after
    runs = np.stack([of, start, length, period], 1)[length >= _shortest_run(period)]
    runs = runs[np.lexsort(runs.T[::-1])]
    runs = runs[(np.diff(runs[:, :3], axis=0, prepend=-1) != 0).any(1)]  # the same stretch has all multiples of its period too
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
    for k, part in zip(some, np.split(runs[:, 1:], np.searchsorted(runs[:, 0], np.arange(1, len(some))))):
        results[k] = part
    return results


def periodic_runs(docs: DataFrame) -> DataFrame:
    """All runs of words in each text, and the text with every run cut to its first period.

    Words are stretches without ASCII white space.  A run is a stretch of at
    least six words that repeats its smallest period four times or more, and that
    no neighbouring word extends.  ``docs`` has ``doc_id`` and ``text``; other
    columns are ignored.  Returns one row per input row, repeated rows included:
    ``doc_id``, ``runs`` with start (word number from 0), length and period, by
    start and period, and ``text``, the words left with one space between them.
    A null or empty text has no runs and becomes empty.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = [(t or b"").split() for t in utf8(batch.column("text"))]
            number = defaultdict(count().__next__)
            runs = find_runs([np.fromiter(map(number.__getitem__, w), np.int64, len(w)) for w in words])
            left = []
            for w, found in zip(words, runs):
                if len(found):
                    change = np.zeros(len(w) + 1, np.int64)
                    np.add.at(change, found[:, 0] + found[:, 2], 1)
                    np.add.at(change, found[:, 0] + found[:, 1], -1)
                    w = [x for x, n in zip(w, np.cumsum(change).tolist()) if not n]
                left.append(b" ".join(w))
            every, ends = np.concatenate(runs), np.cumsum([0, *map(len, runs)])
            runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in every.T], fields=list(_RUN)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, pa.array(left, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, f"doc_id long, runs {RUNS}, text string")

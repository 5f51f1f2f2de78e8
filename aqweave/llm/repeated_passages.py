"""Remove passages that occur more than once, found by doubling their length level by level.

A window of words can only occur twice if every shorter window inside it does.  So
short windows are compared first, and only where they repeat are windows of
twice the length compared, until the wanted length is reached or nothing is left.

Below the wanted length, one short window speaks for each long one: that with the
smallest hash.  Equal long windows choose equal short ones, and neighbours mostly
choose the same, so a level compares about a tenth of all windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqweave.llm.batches import flat, list_lengths, lists, slices, utf8
from aqweave.llm.exchange import bucket_count, by_bucket, to_buckets
from aqweave.llm.words import mixed, stretch_hashes, words_of

ENTRIES = "bucket int, known boolean, hashes array<long>, rows array<long>, row_counts array<int>, starts array<int>, counts array<int>"
PART_ENTRIES = 1000
NO_HASHES = np.zeros(0, np.uint64)
RANGES = "_row long, _starts array<int>, _counts array<int>"


def levels(window: int, shortest: int = 9) -> list[int]:
    """Window lengths to compare: each at most twice the one before, the last one ``window``."""
    found = [window]
    while found[0] > shortest:
        found.insert(0, (found[0] + 1) // 2)
    return found


def _positions(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its count."""
    total = np.cumsum(counts)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - (total - counts), counts)


def _smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """For each position the smallest of the ``width`` values from there on."""
    low, covered = values.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        low[:-step] = np.minimum(low[:-step], low[step:])
        covered += step
    return low


def _speakers(texts: list[bytes | None], alive: np.ndarray | None, length: int, window: int):
    """The short windows that speak for the live long ones: hash, text number, first long window and how many.

    ``alive`` marks live windows among all words of the texts; None means all.
    """
    words = words_of(texts)
    n, none = len(words.starts), np.zeros(0, np.int64)
    at = np.arange(n - window + 1)
    at = at[words.of[at] == words.of[at + window - 1]] if n >= window else none
    if alive is not None:
        at = at[alive[at]]
    if not len(at):
        return none.astype(np.uint64), none, none, none
    first = np.arange(n - length + 1)
    hashes = stretch_hashes(words.hashes(), first, first + length)
    if length == window:
        speaker = at
    else:  # the high bits of the hash, then the position: among equals the first one speaks
        bits = np.uint64(int(n).bit_length())
        ranked = hashes >> bits << bits | first.astype(np.uint64)
        speaker = (_smallest_within(ranked, window - length + 1)[at] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (speaker[1:] != speaker[:-1]) | (at[1:] != at[:-1] + 1))))
    counts = np.diff(np.append(new, len(at)))
    return hashes[speaker[new]], words.of[at[new]], at[new] - words.first[words.of[at[new]]], counts


def _entry_rows(bucket, known, hashes, rows, starts, counts, order, cuts) -> pa.RecordBatch:
    """One row per bucket, with the document rows of its entries run-length encoded."""
    rows = rows[order]
    new = np.zeros(len(rows), bool)
    new[cuts[:-1][cuts[:-1] < len(rows)]] = True
    new[1:] |= rows[1:] != rows[:-1]
    runs = np.flatnonzero(new)
    run_cuts = np.searchsorted(runs, cuts)
    sizes, run_sizes = np.diff(cuts), np.diff(run_cuts)
    columns = [
        pa.array(bucket.astype(np.int32)), pa.array(np.full(len(bucket), known)),
        lists(hashes[order].view(np.int64), sizes) if len(hashes) else lists(hashes.view(np.int64), 0 * sizes),
        lists(rows[runs], run_sizes), lists(np.diff(np.append(runs, len(rows))).astype(np.int32), run_sizes),
        lists(starts[order].astype(np.int32), sizes), lists(counts[order].astype(np.int32), sizes),
    ]
    return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in ENTRIES.split(", ")])


def _repeated(docs: DataFrame, length: int, window: int, buckets: int) -> DataFrame:
    """Live windows of each row whose speaker of ``length`` words occurs again somewhere."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, alive = utf8(batch.column("text")), None
            if "_starts" in batch.schema.names:
                words = words_of(texts)
                offsets = np.repeat(words.first[:-1], list_lengths(batch.column("_starts")))
                alive = np.zeros(len(words.starts), bool)
                alive[_positions(flat(batch.column("_starts")) + offsets, flat(batch.column("_counts")))] = True
            hashes, of, starts, counts = _speakers(texts, alive, length, window)
            if not len(hashes):
                continue
            rows = batch.column("_row").to_numpy()[of]
            # What repeats within this batch is known to repeat; one entry tells the others about it.
            order = np.argsort(hashes, kind="stable")
            same = hashes[order[1:]] == hashes[order[:-1]]
            again = np.zeros(len(hashes), bool)
            again[order[1:][same]] = again[order[:-1][same]] = True
            told = np.unique(hashes[again])
            single = ~again
            none = np.zeros(len(told), np.int64)
            every = [np.concatenate((hashes[single], told)), *(np.concatenate((x[single], none)) for x in (rows, starts, counts))]
            by, cuts = by_bucket(every[0], buckets)
            yield _entry_rows(np.arange(buckets), False, *every, by, cuts)
            if again.any():  # dealt out in even parts, as it makes no difference where they go
                n = int(again.sum())
                parts = min(buckets, 1 + n // PART_ENTRIES)
                bucket = (int(hashes[0] % np.uint64(buckets)) + np.arange(parts)) % buckets
                yield _entry_rows(bucket, True, NO_HASHES, rows[again], starts[again], counts[again], np.arange(n), np.linspace(0, n, parts + 1).astype(np.int64))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = {False: [], True: []}
        for batch in batches:
            for known in kept:
                part = batch.filter(pa.compute.equal(batch.column("known"), known))
                if part.num_rows:
                    rows = np.repeat(flat(part.column("rows")), flat(part.column("row_counts")))
                    kept[known].append((flat(part.column("hashes")), rows, flat(part.column("starts")), flat(part.column("counts"))))
        found = [x[1:] for x in kept[True]]
        if kept[False]:
            hashes, *rest = (np.concatenate(x) for x in zip(*kept[False]))
            order = np.argsort(hashes)
            same = hashes[order[1:]] == hashes[order[:-1]]
            again = np.zeros(len(hashes), bool)
            again[order[1:][same]] = again[order[:-1][same]] = True
            again &= rest[2] > 0  # entries that only tell of a repeat stand for no window
            found.append(tuple(x[again] for x in rest))
        if found:
            rows, starts, counts = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(rows, kind="stable")
            rows, starts, counts = rows[order], starts[order], counts[order]
            yield _entry_rows(np.arange(buckets), True, NO_HASHES, rows, starts, counts, *by_bucket(mixed(rows.view(np.uint64)), buckets))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.repeat(flat(b.column("rows")), flat(b.column("row_counts"))), flat(b.column("starts")), flat(b.column("counts"))) for b in batches if b.num_rows]
        if found:
            rows, starts, counts = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(rows, kind="stable")
            rows, starts, counts = rows[order], starts[order], counts[order]
            new = np.flatnonzero(np.diff(rows, prepend=rows[:1] - 1))
            sizes = np.diff(np.append(new, len(rows)))
            for i in range(0, len(new), 5000):
                a, b = new[i], (new[i + 5000] if i + 5000 < len(new) else len(rows))
                columns = [pa.array(rows[new[i : i + 5000]]), lists(starts[a:b], sizes[i : i + 5000]), lists(counts[a:b], sizes[i : i + 5000])]
                yield pa.RecordBatch.from_arrays(columns, names=["_row", "_starts", "_counts"])

    repeats = to_buckets(docs.mapInArrow(find, ENTRIES), buckets).mapInArrow(compare, ENTRIES)
    return to_buckets(repeats, buckets).mapInArrow(gather, RANGES)


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Texts without the words that lie in a repeated window of ``window`` words.

    Words are stretches without ASCII white space.  A window is repeated if its
    words also start anywhere else, in the same text or another; windows are
    judged on the texts as they come in, so no copy of a repeated passage
    stays.  ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``, the words left with one space between them.  A null text has no
    words.  Rows that repeat another row lose all their windows.

    Rows are known by a hash of their id and text, so rows that are equal in
    both share their result.  Texts are shuffled once and read again for every
    level; sorting them keeps a repeated task's output the same.
    """
    buckets = bucket_count(docs.sparkSession)
    docs = docs.select(F.xxhash64("doc_id", "text").alias("_row"), F.col("doc_id").cast("long"), "text")
    rows = docs.repartition(buckets, "_row").sortWithinPartitions("_row")
    alive = None
    for length in levels(window):
        live = rows if alive is None else rows.join(alive, "_row")
        alive = _repeated(live, length, window, buckets)  # with the same columns each time, so that Spark shuffles them once

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            results = []
            for text, starts, counts in zip(utf8(batch.column("text")), batch.column("_starts"), batch.column("_counts")):
                words, removed = (text or b"").split(), 0
                if starts.is_valid:
                    starts, counts = (x.values.to_numpy() for x in (starts, counts))
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + counts + window - 1, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    removed = int(gone.sum())
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                results.append((len(words) + removed, removed, b" ".join(words)))
            n, gone, left = zip(*results)
            columns = [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "text"])

    return rows.join(alive, "_row", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")

"""Find benchmark passages in documents with Aho-Corasick automata.

Benchmark items and documents are normalised alike: A-Z in lower case, words of
letters, digits and non-ASCII characters, one space between words.  Every run
of ``window`` words of an item is a pattern of an automaton, which reads each
document once.  A benchmark with more patterns than one automaton should hold is
dealt to several, used one after the other.  Matches are mapped back to words and
to places in the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqweave.llm.batches import slices, utf8

#: Characters of patterns in one automaton, which needs about 45 bytes for each.
AUTOMATON_CHARS = 16_000_000
#: Rows that a task holds while several automata read them, so that building these pays.
HELD_BYTES = 64 << 20
FOUND = "n_words long, hits array<struct<start:int,end:int>>, n_hit long, items array<string>"

#: ASCII letters and digits stay, with letters in lower case; other ASCII becomes a space.
_FOLD = bytes(
    c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower()
)


def normalised(text: bytes | None) -> str:
    """The words of a text with one space before, between and after them."""
    words = (text or b"").translate(_FOLD).split()
    return f" {b' '.join(words).decode('utf-8', 'replace')} " if words else " "


def patterns(items: list[tuple[str, str | None]], window: int) -> dict[str, set[str]]:
    """Each pattern with the ids of its items: runs of ``window`` words, or a shorter item as a whole."""
    found = defaultdict(set)
    for item, text in items:
        words = normalised((text or "").encode()).split(" ")[1:-1]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found[f" {' '.join(words[i : i + window])} "].add(item)
    return found


def parts(items: Iterable[tuple[str, str | None]], window: int, limit: int) -> Iterator[list[tuple[str, str]]]:
    """The items in lists whose patterns have about ``limit`` characters each; a long item is cut between two patterns."""
    part, size = [], 0
    for item, text in items:
        words = normalised((text or "").encode()).split(" ")[1:-1]
        if not words:
            continue
        run, first = min(window, len(words)), 0
        places = list(accumulate((len(word) + 1 for word in words), initial=0))
        for last in range(run, len(words) + 1):
            size += places[last] - places[last - run] + 1
            if size >= limit:
                yield [*part, (item, " ".join(words[first:last]))]
                part, size, first = [], 0, last - run + 1
        if len(words) - first >= run:
            part.append((item, " ".join(words[first:])))
    if part:
        yield part


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of the original text, in characters."""
    buffer = np.frombuffer(text, np.uint8)
    inside = np.frombuffer(text.translate(_FOLD), np.uint8) != 0x20
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    characters = np.concatenate(([0], np.cumsum((buffer & 0xC0) != 0x80)))
    return characters[edges[::2]], characters[edges[1::2]]


def _runs(hit: np.ndarray) -> np.ndarray:
    """(first, last + 1) of each run of hit words."""
    return np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)


def _automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, ids in patterns(items, window).items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, ids))
    automaton.make_automaton()
    return automaton


def _mark(automaton: ahocorasick.Automaton, batches: list[pa.RecordBatch], marks: list[dict[int, tuple[np.ndarray, set[str]]]]) -> None:
    """Add the words hit and the items found to each batch's marks, by row."""
    for batch, marked in zip(batches, marks):
        for row, text in enumerate(utf8(batch.column("text"))):
            plain = normalised(text)
            matches = list(automaton.iter(plain))
            if not matches:
                continue
            hit, seen = marked.setdefault(row, (np.zeros(plain.count(" ") - 1, bool), set()))
            last = words = 0
            for end, (length, items) in matches:
                words += plain.count(" ", last, end)  # words up to the match's last space
                last = end
                hit[words - length : words] = True
                seen |= items


def _held(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[list[pa.RecordBatch]]:
    """Batches in lists of about ``limit`` bytes, and one batch at least."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def _search(docs: DataFrame, dealt: list[list[tuple[str, str]]], window: int) -> DataFrame:
    kinds = {
        "n_words": pa.int64(),
        "hits": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.string()),
    }

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only = _automaton(dealt[0], window) if len(dealt) == 1 else None
        for held in _held(slices(batches), HELD_BYTES if len(dealt) > 1 else 0):
            marks = [{} for _ in held]
            for part in dealt:  # an automaton is freed before the next one is built
                _mark(only or _automaton(part, window), held, marks)
            for batch, marked in zip(held, marks):
                rows = []
                for row, text in enumerate(utf8(batch.column("text"))):
                    if row not in marked:
                        rows.append((len((text or b"").translate(_FOLD).split()), [], 0, []))
                        continue
                    hit, seen = marked[row]
                    starts, ends = word_places(text)
                    spans = [{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in _runs(hit)]
                    rows.append((len(hit), spans, int(hit.sum()), sorted(seen)))
                found = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds.values())]
                yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, *kinds])

    docs = docs.drop(*kinds)
    return docs.mapInArrow(search, T.StructType([*docs.schema, *T.StructType.fromDDL(FOUND)]))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Words of each document that lie in a run of ``window`` words of a benchmark item.

    ``docs`` has ``text``, ``benchmark`` has ``item_id`` and ``text``.  An item
    of fewer words counts as one run.  Returns all columns of ``docs`` and
    ``n_words``, ``hits`` (start and end of each hit stretch in the original
    text, in characters), ``n_hit`` (words hit) and ``items`` (ids of the items
    found, sorted as text), which replace columns of those names.  Null and
    empty texts have no words; an empty benchmark hits nothing.

    The benchmark's texts go to every task, which makes the automata from them:
    one for up to ``AUTOMATON_CHARS`` characters of patterns, and for a larger
    benchmark one after the other, with the words hit and items found by any of
    them united for each document.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null and item_id is not null")
    return _search(docs, list(parts(map(tuple, items.toLocalIterator()), window, AUTOMATON_CHARS)), window)


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no run of ``window`` words with a benchmark item."""
    marked = benchmark_overlap(docs.select("text", F.struct(*docs.columns).alias("row")), benchmark, window)
    return marked.where("n_hit = 0").select("row.*")

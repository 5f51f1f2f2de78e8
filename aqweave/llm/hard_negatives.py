"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors are cut into two halves, and each half belongs to the nearest centre of its
own small codebook, so two codebooks make many cells (an inverted multi-index).  For
an anchor, a half's product with any member of a centre is bounded by its product with
the centre and the centre's radius; the sum of two such bounds is a cell's.  A heap
over both sorted lists gives the cells by falling bound, and a search ends once no cell
left can add to what it has found.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqweave.llm.batches import flat, list_lengths
from aqweave.session import checkpoint_root

CENTRES = 16
SAMPLE_ROWS = 10_000
BLOCK_ROWS = 16_384
ANCHOR_ROWS = 512
ROWS_AT_ONCE = 512
BLOCKS = "block long, low long, high long, ids array<long>, labels array<long>, vectors binary"
ANCHORS = "block long, anchor_ids array<long>, anchor_labels array<long>, anchors binary, levels binary"
FOUND = "anchor_id long, nth int, vec_id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < list_lengths(column)[:, None]] = flat(column)
    return matrix


def train_codebooks(sample: np.ndarray, centres: int = CENTRES, rounds: int = 10) -> list[np.ndarray]:
    """Centres of both halves of the sample's vectors, by Lloyd's algorithm."""
    books = []
    for half in np.array_split(sample, 2, axis=1):
        book = half[np.linspace(0, len(half) - 1, min(centres, len(half))).astype(int)]
        for _ in range(rounds):
            nearest = _nearest(half, book)
            sizes = np.bincount(nearest, minlength=len(book))
            sums = np.stack([np.bincount(nearest, column, len(book)) for column in half.T], 1) if half.size else book
            book = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], book)
        books.append(book)
    return books


def _nearest(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return ((book**2).sum(1) - 2 * half @ book.T).argmin(1)


class Cells:
    """The rows of one block by cell."""

    def __init__(self, vectors: np.ndarray, books: list[np.ndarray]):
        self.books, self.radii, nearest = books, [], []
        for half, book in zip(np.array_split(vectors, 2, axis=1), books):
            nearest.append(_nearest(half, book))
            radius = np.full(len(book), -np.inf)  # of centres without rows
            np.maximum.at(radius, nearest[-1], np.sqrt(((half - book[nearest[-1]]) ** 2).sum(1)))
            self.radii.append(radius)
        cell = nearest[0] * len(books[1]) + nearest[1]
        self.order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[self.order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def by_bound(self, anchor: np.ndarray) -> Iterator[tuple[float, int]]:
        """Cells with rows, and a bound on their products with ``anchor``, the highest first."""
        halves = np.array_split(anchor, 2)
        bounds = [h @ book.T + np.sqrt(h @ h) * np.maximum(r, 0) for h, book, r in zip(halves, self.books, self.radii)]
        first, second = (sorted(((b, c) for c, b in enumerate(bound.tolist()) if r[c] >= 0), reverse=True) for bound, r in zip(bounds, self.radii))
        heap = [(-first[0][0] - second[0][0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            if j + 1 < len(second):
                heappush(heap, (-first[i][0] - second[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heappush(heap, (-first[i + 1][0] - second[0][0], i + 1, 0))
            cell = first[i][1] * len(self.books[1]) + second[j][1]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound + 1e-9 * (1 + abs(bound)), cell


def _search(cells: Cells, vectors: np.ndarray, ids: np.ndarray, fits: np.ndarray, anchor: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores the first ``k`` rows in it, by falling score and then id.

    ``vectors`` and ``ids`` are in cell order, and ``fits`` marks the rows that may be found.
    """
    best = [(np.zeros(0), np.zeros(0, np.int64))] * len(windows)
    open_, waiting, size = list(range(len(windows))), [], 0

    def needed(w: int) -> float:
        """The least score that still matters to a window."""
        return windows[w][0] if len(best[w][0]) < k else best[w][0][-1]

    def look() -> None:
        at = np.concatenate([np.arange(a, b) for a, b in waiting])
        at = at[fits[at]]
        scores = vectors[at] @ anchor
        for w in open_:
            low, high = windows[w]
            inside = (scores >= low) & (scores <= high)
            s, i = np.concatenate([best[w][0], scores[inside]]), np.concatenate([best[w][1], ids[at[inside]]])
            order = np.lexsort((i, -s))[:k]
            best[w] = s[order], i[order]

    for bound, cell in cells.by_bound(anchor):
        if waiting and (size >= ROWS_AT_ONCE or all(bound < needed(w) for w in open_)):
            look()
            waiting, size = [], 0
            open_ = [w for w in open_ if bound >= needed(w)]
        if not open_:
            return best
        waiting.append((cells.starts[cell], cells.starts[cell + 1]))
        size += cells.starts[cell + 1] - cells.starts[cell]
    if waiting:
        look()
    return best


def _blocks(rows: DataFrame, width: int) -> DataFrame:
    """Rows in order of their label, packed into blocks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(i, BLOCK_ROWS)
                labels = part.column("label").to_numpy()
                columns = [[0], [labels.min()], [labels.max()], [part.column("id").to_pylist()], [labels.tolist()], [_matrix(part.column("v"), width).tobytes()]]
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=[c.split()[0] for c in BLOCKS.split(", ")])

    order = ["label", F.xxhash64("id"), "id"]  # a label with most of the rows is cut too
    packed = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "label", "v").mapInArrow(pack, BLOCKS)
    return packed.withColumn("block", F.monotonically_increasing_id())


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Negatives of every row that meets ``is_anchor``, for each of its positives.

    A row's score is its inner product with the anchor, after components are
    multiplied by ``scale`` and rounded down, so scores are whole numbers and exact.
    An anchor's positives are the first ``positives`` other rows of its label, by
    falling score and then id.  For each, the first ``negatives`` rows of other
    labels are returned whose score is at least ``least_percent`` % of the
    positive's and not above it; fewer if there are fewer.

    Labels are whole numbers.  Rows with a null id, label, vector or component, or
    one that is not finite, take no part; shorter vectors count as if zeros
    followed.  A row is no positive of an anchor with its own id, and repeated rows
    are repeated results.  Of anchors that share an id, the smallest label and
    vector asks.  Codebooks are fitted to ``SAMPLE_ROWS`` rows at most; they decide how
    early a search ends, not what it finds.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & usable).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    ).checkpoint()
    width = rows.agg(F.max(F.size("v"))).first()[0]
    if not width:
        return spark.createDataFrame([], RESULT)
    books = train_codebooks(_matrix(rows.select("v").orderBy(F.xxhash64("id"), "v").limit(SAMPLE_ROWS).toArrow().column("v").combine_chunks(), width))
    blocks = _blocks(rows, width).checkpoint()
    places = [tuple(r) for r in blocks.select("block", "low", "high").collect()]  # three numbers per block
    anchors = rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "v")).alias("a")).select("id", "a.*")

    def aim(same_label: bool):
        """Send anchors, many at once, to every block that may hold what they look for."""

        def aimed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(0, batch.num_rows, ANCHOR_ROWS):
                    part = batch.slice(i, ANCHOR_ROWS)
                    ids, labels, matrix = part.column("id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("v"), width)
                    levels = np.full((len(ids), positives), np.nan)
                    if not same_label:
                        levels[np.arange(positives) < list_lengths(part.column("levels"))[:, None]] = flat(part.column("levels"))
                    for block, low, high in places:
                        go = (low <= labels) & (labels <= high) if same_label else (low != labels) | (labels != high)
                        if go.any():
                            columns = [[block], [ids[go].tolist()], [labels[go].tolist()], [matrix[go].tobytes()], [levels[go].tobytes()]]
                            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=[c.split()[0] for c in ANCHORS.split(", ")])

        return aimed

    def search(same_label: bool):
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    x = np.frombuffer(row["vectors"]).reshape(-1, width)
                    cells = Cells(x, books)
                    x, ids, labels = x[cells.order], np.array(row["ids"])[cells.order], np.array(row["labels"])[cells.order]
                    results = []
                    for anchor_id, own, q, levels in zip(row["anchor_ids"], row["anchor_labels"], np.frombuffer(row["anchors"]).reshape(-1, width), np.frombuffer(row["levels"]).reshape(-1, positives)):
                        if same_label:
                            fits, windows, k = (labels == own) & (ids != anchor_id), [(-np.inf, np.inf)], positives
                        else:
                            fits, windows, k = labels != own, [(-(-least_percent * s // 100), s) for s in levels[~np.isnan(levels)]], negatives
                        for nth, (scores, at) in enumerate(_search(cells, x, ids, fits, q, windows, k)):
                            results += [(anchor_id, nth, i, s) for i, s in zip(at.tolist(), scores.tolist())]
                    columns = zip(*results) if results else [[]] * 4
                    yield pa.RecordBatch.from_arrays([pa.array(np.array(c, np.int64)).cast(t) for c, t in zip(columns, [pa.int64(), pa.int32(), pa.int64(), pa.int64()])], names=[c.split()[0] for c in FOUND.split(", ")])

        return found

    def best(asking: DataFrame, same_label: bool, k: int) -> DataFrame:
        met = asking.mapInArrow(aim(same_label), ANCHORS).join(blocks.drop("low", "high"), "block").drop("block")
        order = Window.partitionBy("anchor_id", "nth").orderBy(F.col("score").desc(), "vec_id")
        return met.mapInArrow(search(same_label), FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = best(anchors, True, positives).select("anchor_id", (F.col("rank") - 1).alias("nth"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    levels = near.groupBy(F.col("anchor_id").alias("id")).agg(F.transform(F.array_sort(F.collect_list(F.struct("nth", "positive_score"))), lambda p: p["positive_score"]).alias("levels"))
    hard = best(anchors.join(levels, "id"), False, negatives)
    return hard.join(near, ["anchor_id", "nth"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

"""Exact top-k search by inner product, longest vectors first.

Vectors are sorted by length and cut into blocks.  The block of the longest
vectors gives each query a first list of k scores; no later vector matters unless
it can reach the lowest of them.  Vectors are rotated so that most of what tells
them apart lies in the first components (the singular vectors of the whole table).
The product of those components, plus the product of the lengths of what is left,
bounds the full product by the Cauchy-Schwarz inequality, and only vectors whose
bound reaches the list are multiplied in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqweave.llm.batches import flat
from aqweave.session import checkpoint_root

BLOCK_ROWS = 4096
QUERY_ROWS = 512
BLOCKS = "longest double, ids array<long>, vectors binary"


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``v``, each component times ``scale`` rounded down; without rows that hold a null, NaN or infinity."""
    components = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite).select(F.col(key).cast("long").alias("id"), components.alias("v"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = flat(column)
    return matrix


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Singular vectors of the whole table, the strongest first, from its ``width`` x ``width`` product sums."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            matrix = _matrix(batch.column("v"), width)
            total += matrix.T @ matrix
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["i", "x"])

    sums = vectors.select("v").mapInArrow(products, "i long, x double").groupBy("i").agg(F.sum("x").alias("x")).orderBy("i").toArrow()
    return np.linalg.eigh(sums.column("x").to_numpy().reshape(width, width))[1][:, ::-1]


def _blocks(sorted_rows: DataFrame, width: int, size: int) -> DataFrame:
    """Rows packed in their order, at most ``size`` to a block."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, size):
                part = batch.slice(i, size)
                matrix = _matrix(part.column("v"), width)
                longest = float(np.sqrt((matrix**2).sum(1).max()))
                columns = [[longest], [part.column("id").to_pylist()], [matrix.tobytes()]]
                kinds = [pa.float64(), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["longest", "ids", "vectors"])

    return sorted_rows.mapInArrow(pack, BLOCKS)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest score of each row, or minus infinity if there are fewer."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, -k, axis=1)[:, -k]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that meets ``is_query``.

    Components are multiplied by ``scale`` and rounded down first, so scores are
    whole numbers and exact.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller id, and a query with
    fewer than ``k`` candidates gets them all.  Rows with a null id, a null
    vector or a component that is null or not finite take no part; shorter
    vectors count as if zeros followed.  A row is no candidate for a query
    with its own id, and repeated rows are repeated results.  Of query rows that
    share an id, the smallest vector asks.
    """
    checkpoint_root(vectors.sparkSession)
    numbers = whole_vectors(vectors, key, vector, scale).checkpoint()
    queries = whole_vectors(vectors.where(is_query), key, vector, scale).groupBy("id").agg(F.min("v").alias("v"))
    result = "query_id long, vec_id long, score long"
    width = numbers.agg(F.max(F.size("v"))).first()[0]
    if not width:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rotation, head = _rotation(numbers, width), max(1, width // 4)

    length = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    by_length = numbers.withColumn("_length", length).repartitionByRange(F.col("_length").desc(), "id").sortWithinPartitions(F.col("_length").desc(), "id")
    blocks = _blocks(by_length.select("id", "v"), width, BLOCK_ROWS)
    blocks = blocks.withColumn("block", F.monotonically_increasing_id()).checkpoint()
    first = blocks.orderBy(F.col("longest").desc()).first()  # one block of the longest vectors
    first_ids, first_vectors = np.array(first["ids"]), np.frombuffer(first["vectors"]).reshape(-1, width)
    lengths = [(r["block"], r["longest"]) for r in blocks.select("block", "longest").collect()]  # two numbers per block

    def aim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send queries, with the score each must reach, to every block that can reach it."""
        for batch in batches:
            for i in range(0, batch.num_rows, QUERY_ROWS):
                part = batch.slice(i, QUERY_ROWS)
                ids, matrix = part.column("id").to_numpy(), _matrix(part.column("v"), width)
                scores = np.where(first_ids == ids[:, None], -np.inf, matrix @ first_vectors.T)
                least, norms = _best(scores, k), np.sqrt((matrix**2).sum(1))
                for block, longest in lengths:
                    can = norms * longest * (1 + 1e-9) >= least
                    if can.any():
                        columns = [[block], [ids[can].tolist()], [least[can].tolist()], [matrix[can].tobytes()]]
                        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.binary()]
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["block", "query_ids", "least", "queries"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, x = np.array(row["ids"]), np.frombuffer(row["vectors"]).reshape(-1, width)
                query_ids, least, q = np.array(row["query_ids"]), np.array(row["least"]), np.frombuffer(row["queries"]).reshape(-1, width)
                x_turned, q_turned = x @ rotation, q @ rotation
                x_rest, q_rest = (np.sqrt((t[:, head:] ** 2).sum(1)) for t in (x_turned, q_turned))
                bound = q_turned[:, :head] @ x_turned[:, :head].T + np.outer(q_rest, x_rest)
                slack = 1e-6 * (1 + np.abs(bound).max())
                possible = (bound + slack >= least[:, None]) & (ids != query_ids[:, None])
                wanted = np.flatnonzero(possible.any(0))
                products = q @ x[wanted].T
                at_q, at_x = np.nonzero(possible[:, wanted] & (products >= least[:, None]))
                scores, at_x = products[at_q, at_x], wanted[at_x]
                order = np.lexsort((ids[at_x], -scores, at_q))
                at_q, at_x, scores = at_q[order], at_x[order], scores[order]
                nth = np.arange(len(at_q)) - np.searchsorted(at_q, at_q)
                kept = nth < k
                columns = [query_ids[at_q[kept]], ids[at_x[kept]], scores[kept].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    aimed = queries.mapInArrow(aim, "block long, query_ids array<long>, least array<double>, queries binary")
    found = aimed.join(blocks, "block").select("query_ids", "least", "queries", "ids", "vectors").mapInArrow(search, result)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

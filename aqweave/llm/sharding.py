"""Deal ordered rows into contiguous shards of equal byte size.

Rows are range-partitioned by key.  The byte totals of the partitions, summed in
order, say where each partition begins in the whole; a running sum inside a
partition then gives every row its place, and the whole is cut at equal
targets.  No task ever sees more than one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqweave.session import checkpoint_root


def balanced_shards(sized: DataFrame, shards: int, key: str = "doc_id", size: str = "size") -> DataFrame:
    """Give each row a ``shard`` (0 to ``shards`` - 1) and its ``slot`` there, gapless from 0.

    Shards follow the order of ``key`` (nulls first) and are as equal in total
    ``size`` as whole rows allow; rows with equal keys stay in a fixed order by
    their other columns.  Each row is kept as often as it occurs and a null
    size counts as 0.  An empty table gives no rows.  Pass the columns that the
    result needs and not the texts: they are shuffled and checkpointed.  Names
    starting with an underscore are used here and must not be in ``sized``.
    """
    checkpoint_root(sized.sparkSession)
    rest = [c for c in sized.columns if c != key]
    order = [F.col(key).asc_nulls_first(), *rest]
    ranged = (
        sized.withColumn("_size", F.coalesce(F.col(size), F.lit(0)).cast("long"))
        .repartitionByRange(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    parts = ranged.groupBy("_part").agg(F.sum("_size").alias("_bytes"), F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    parts = parts.select(
        "_part",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
    )
    inside = Window.partitionBy("_part").orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        ranged.withColumn("_end", F.sum("_size").over(upto))
        .withColumn("_nth", F.row_number().over(inside))
        .join(F.broadcast(parts), "_part")
        .withColumn("_middle", F.col("_bytes_before") + F.col("_end") - F.col("_size") / 2)
        .withColumn("_row", F.col("_rows_before") + F.col("_nth") - 1)
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor(F.col("_middle") * shards / F.greatest("_total", F.lit(1)))).cast("int"))
    )
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select(*sized.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot"))

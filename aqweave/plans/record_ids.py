"""Record ids for stored tables.

``assign_record_ids`` numbers rows 1..N without gaps, deterministically: a
row's id depends only on its key, so rerunning a load or retrying a failed
task gives every row the same id.  Rows are spread over hash buckets of the
key (so a hot county or site cannot pile onto one task), numbered within their
bucket in key order, and shifted by the row count of the buckets before
theirs.  The per-bucket counts form a table of at most ``buckets`` rows, which
is the only thing broadcast.

``assign_unique_ids`` only needs distinct positive ids and costs no shuffle:
``monotonically_increasing_id`` is unique across partitions of one write.
It suits the large hourly tables, whose rows need not be unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096


def assign_record_ids(
    df: DataFrame,
    id_col: str,
    key_cols,
    start: int | DataFrame = 1,
    buckets: int = DEFAULT_BUCKETS,
    then_by=(),
) -> DataFrame:
    """Prepend ``id_col`` holding ``start .. start + N - 1``, one per row.

    ``key_cols`` should identify rows; rows equal on the key get consecutive
    ids in the order of the columns ``then_by``.  ``start`` may be a one-row,
    one-column DataFrame (for example ``max(id) + 1`` of rows kept elsewhere),
    so that the offset is computed by Spark without a driver round trip.
    """
    key_cols = list(key_cols)
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(buckets)).alias("_bucket")
    bucketed = df.select(bucket, "*")
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_offset"))
    if isinstance(start, DataFrame):
        base = start.select(F.lit(1).alias("_k"), F.col(start.columns[0]).cast("long").alias("_start"))
        offsets = (
            offsets.withColumn("_k", F.lit(1))
            .join(F.broadcast(base.limit(1)), "_k")
            .drop("_k")
        )
    else:
        offsets = offsets.withColumn("_start", F.lit(int(start)).cast("long"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*key_cols, *then_by))
    numbered = bucketed.withColumn("_rn", within)
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .select(
            (F.col("_start") + F.col("_offset") + F.col("_rn") - 1).cast("long").alias(id_col),
            *[F.col(f"`{c}`") for c in df.columns],
        )
    )


def assign_unique_ids(df: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Prepend distinct positive ``id_col`` values (not gapless), with no shuffle."""
    return df.select(
        (F.monotonically_increasing_id() + F.lit(int(start))).cast("long").alias(id_col), "*"
    )

"""Find equal 64-bit keys among very many, moving arrays between tasks instead of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import numpy as np


def bucket_count(spark: SparkSession) -> int:
    """One bucket per shuffle partition, so that a bucket fits where a partition does."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts ``keys`` by bucket and keeps them in place otherwise, and where each bucket starts."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint32)
    order = np.argsort(bucket.astype(np.uint16) if buckets <= 1 << 16 else bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def to_buckets(df: DataFrame, buckets: int) -> DataFrame:
    """One partition per value of ``bucket``."""
    return df.repartitionById(buckets, F.col("bucket"))

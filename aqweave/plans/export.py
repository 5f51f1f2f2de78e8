"""Appending stored tables to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_BATCH_ROWS = 100_000


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batchsize: int = DEFAULT_BATCH_ROWS, num_partitions: int | None = None,
                column_types: str | None = None) -> None:
    """Append ``df`` to ``table`` at ``url`` in batches of ``batchsize`` rows.

    ``num_partitions`` caps the number of concurrent connections (Spark
    coalesces to it before writing); ``column_types`` sets the DDL column
    types used if Spark has to create the table.  Appends are not idempotent:
    export a published table once per publish, or export into an empty table.
    """
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", int(batchsize))
    if num_partitions:
        writer = writer.option("numPartitions", int(num_partitions))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(spark, url: str, table: str, properties: dict[str, str] | None = None,
              predicates: list[str] | None = None):
    """A table of a relational database as a DataFrame.

    ``predicates`` (one WHERE clause per partition, for example one per year)
    split the read into parallel queries; filters on the result are pushed
    into each query by Spark.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props).load()

"""Streaming jobs over raw hourly rows arriving as files.

Every job reads the raw rows with ``readStream`` and processes each
micro-batch in ``foreachBatch``: the batch's new distinct rows are stored
(see ``row_store``), then the job's own table is brought up to date from
them.  Batch ids make every write idempotent, and the stream's checkpoint
records which batches are done, so a job can be stopped and restarted at any
point.

- ``stream_ingest_readings``: the stored rows, typed, are R.
- ``stream_daily_means``: each batch stores the sum and count of its new rows per
  site-day, and reading combines them, so late rows for days already reported
  count without touching what is stored.
- ``stream_threshold_alerts``: alerts of a batch's new rows only, stored
  under the batch id, so each alert is raised once.
- ``stream_particulate_nowcast``: current particulate levels of the months a batch
  touched are recomputed, with the months next to them that share their hours.
- ``stream_hourly_gases_weather``: the hourly weather-gas table of the months a
  batch touched is recomputed, so a late second instrument turns an hour's
  rows into the full combination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aqweave import catalog
from aqweave.operators.air_index import particulate_nowcast
from aqweave.operators.daily import not_null
from aqweave.operators.hourly import hourly_joined
from aqweave.operators.ingest import type_readings
from aqweave.operators.warnings import hourly_exceedances
from aqweave.plans.jobs import HOURLY_ID, hourly_columns
from aqweave.plans.record_ids import assign_unique_ids
from aqweave.plans.storage import max_id, read_or_empty, read_table
from aqweave.streaming.row_store import RAW_TABLE_SCHEMA, append_batch, months_around, stored_rows, touched_months

DAILY_SUMS_DDL = (
    "code string, source_year int, state_name string, county_name string, site_num string, date_GMT date, "
    "total double, n_values bigint, batch_id bigint"
)
ALERTS_DDL = (
    "limit_id bigint, level string, limit_value double, code string, state_name string, "
    "county_name string, site_num string, latitude double, longitude double, date_GMT date, "
    "time_GMT int, value double, batch_id bigint"
)

NOWCAST_DDL = (
    "code string, state_name string, county_name string, site_num string, date_GMT date, "
    "time_GMT int, hours int, nowcast double, month string"
)


def raw_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
               glob: str | None = None) -> DataFrame:
    """Raw hourly rows read as a stream of Parquet files in the folder ``source``.

    ``glob`` limits the files to names matching it; new matching files are
    picked up as they land.
    """
    reader = spark.readStream.schema(RAW_TABLE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def readings_of(spark: SparkSession, store: str) -> DataFrame:
    """R over the rows stored so far."""
    return type_readings(stored_rows(spark, store))


def start_ingest(spark, source, folder, available_now=True, files_per_batch=None, glob=None) -> StreamingQuery:
    """Keep ``<folder>/rows`` equal to the clean distinct rows seen so far."""
    store = f"{folder}/rows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(spark, batch, store, batch_id)

    return _start(raw_stream(spark, source, files_per_batch, glob), handle, f"{folder}/checkpoint", available_now)


def start_daily_means(spark, source, folder, available_now=True, files_per_batch=None, glob=None) -> StreamingQuery:
    """Keep ``<folder>/daily_sums`` adding up to daily_mean over all rows seen so far."""
    store, sums = f"{folder}/rows", f"{folder}/daily_sums"

    def handle(batch: DataFrame, batch_id: int) -> None:
        added = append_batch(spark, batch, store, batch_id)
        partial = (
            type_readings(added).where(not_null(*catalog.DAILY_KEY))
            .groupBy("code", *catalog.DAILY_KEY)
            .agg(F.sum("value").alias("total"), F.count("value").alias("n_values"))
        )
        (
            partial.withColumn("batch_id", F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(sums)
        )

    return _start(raw_stream(spark, source, files_per_batch, glob), handle, f"{folder}/checkpoint", available_now)


def start_threshold_alerts(spark, source, alert_limits: DataFrame, folder, available_now=True,
                           files_per_batch=None, glob=None) -> StreamingQuery:
    """Append to ``<folder>/alerts`` the hourly limit alerts of each batch's new rows."""
    store, alerts = f"{folder}/rows", f"{folder}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        added = append_batch(spark, batch, store, batch_id)
        fired = hourly_exceedances(type_readings(added), alert_limits)
        (
            fired.withColumn("batch_id", F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(alerts)
        )

    return _start(raw_stream(spark, source, files_per_batch, glob), handle, f"{folder}/checkpoint", available_now)


def start_particulate_nowcast(spark, source, folder, available_now=True, files_per_batch=None, glob=None) -> StreamingQuery:
    """Keep ``<folder>/nowcast`` equal to the current particulate levels over all rows seen so far.

    A reading counts for eleven more hours, so it can change the next month's
    first levels too, and those of any month need the last hours of the one before.
    """
    store, table = f"{folder}/rows", f"{folder}/nowcast"

    def handle(batch: DataFrame, batch_id: int) -> None:
        added = append_batch(spark, batch, store, batch_id)
        changed = months_around(touched_months(added.where(F.col("code").isin(*catalog.codes_of("particulates")))), after=1)
        levels = particulate_nowcast(type_readings(stored_rows(spark, store, months_around(changed, before=1))))
        (
            levels.withColumn("month", F.date_format("date_GMT", "yyyy-MM")).where(F.col("month").isin(*changed))
            .hint("rebalance", "month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month")
            .parquet(table)
        )

    return _start(raw_stream(spark, source, files_per_batch, glob), handle, f"{folder}/checkpoint", available_now)


def start_hourly_gases_weather(spark, source, folder, available_now=True,
                               files_per_batch=None, glob=None) -> StreamingQuery:
    """Keep ``<folder>/hourly_gases_weather`` equal to the hourly job over all rows seen so far."""
    store, table = f"{folder}/rows", f"{folder}/hourly_gases_weather"

    def handle(batch: DataFrame, batch_id: int) -> None:
        added = append_batch(spark, batch, store, batch_id)
        id_col, stored = HOURLY_ID["gases"], read_table(spark, table)
        start = 1 if stored is None else max_id(stored, id_col).first()[0] + 1
        joined = hourly_joined(type_readings(stored_rows(spark, store, touched_months(added))), "gases")
        months = ("source_year", "GMT_year", "GMT_month")
        (
            assign_unique_ids(joined.hint("rebalance", *months), id_col, start=start)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*months)
            .parquet(table)
        )

    return _start(raw_stream(spark, source, files_per_batch, glob), handle, f"{folder}/checkpoint", available_now)


def stored_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Daily means over all rows seen so far, added up from what each batch stored."""
    sums = read_or_empty(spark, f"{folder}/daily_sums", DAILY_SUMS_DDL)
    total, n = F.sum("total"), F.sum("n_values")
    return sums.groupBy("code", *catalog.DAILY_KEY).agg(F.try_divide(total, n).alias("mean_value"), n.alias("n_values"))


def stored_alerts(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, f"{folder}/alerts", ALERTS_DDL)
    if df is None:
        df = spark.createDataFrame([], ALERTS_DDL)
    return df.drop("batch_id")


def stored_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    return read_or_empty(spark, f"{folder}/nowcast", NOWCAST_DDL).drop("month")


def stored_hourly_gases_weather(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, f"{folder}/hourly_gases_weather")
    if df is None:
        return hourly_joined(readings_of(spark, f"{folder}/rows"), "gases") \
            .select(F.lit(None).cast("long").alias("gases_record_id"), "*").limit(0)
    return df.select(*hourly_columns("gases"))

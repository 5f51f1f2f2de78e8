"""From raw hourly rows to the long typed readings table R.

Every later job reads R: ``code, source_year, state_name, county_name,
site_num, latitude, longitude, date_GMT, time_GMT, value, mdl``.

Order of work, and why:

1. The object-name rule keeps rows of hourly inputs and gives them their code
   and source year (one pattern per row).
2. The humidity and wind files hold two series each; the series filters keep
   relative humidity and wind speed.  They are pure functions of a row, so
   applying them before the repeat check gives the same rows and shuffles less.
3. Repeated rows count once per code and year, comparing all 24 raw columns
   (not the object name, so a re-issued copy of a file adds nothing).  Rows are
   dealt out by site and day first: equal rows meet, no hot county or site can
   concentrate them on one task, and later means of a day are nearly complete
   before they are shuffled.
4. Typing never raises: bad text becomes NULL and the row stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqweave import catalog
from aqweave.functions.parsing import finite_double, hour_of, strict_date, trim_whitespace, valid_hour
from aqweave.sources.file_names import tag_source

READINGS_COLUMNS = (
    "code", "source_year", "state_name", "county_name", "site_num", "latitude",
    "longitude", "date_GMT", "time_GMT", "value", "mdl",
)

READINGS_DDL = (
    "code string, source_year int, state_name string, county_name string, site_num string, "
    "latitude double, longitude double, date_GMT date, time_GMT int, value double, mdl double"
)

ROWS_A_PART = 200_000
MOST_PARTS = 200
#: Raw columns by which rows are dealt out; a day of one site holds few rows.
SITE_DAY = ("state_name", "county_name", "site_num", "date_gmt")


def series_filter(tagged: DataFrame) -> DataFrame:
    """Keep relative humidity in humidity files and wind speed in wind files."""
    humidity_ok = (F.col("code") != catalog.HUMIDITY_CODE) | (
        trim_whitespace("parameter_name") == catalog.HUMIDITY_PARAMETER_NAME
    )
    wind_ok = (F.col("code") != catalog.WIND_CODE) | (
        F.col("parameter_code") == catalog.WIND_SPEED_PARAMETER_CODE
    )
    return tagged.where(humidity_ok & wind_ok)


def dealt_out(rows: DataFrame, at_most: int | None = None, by=None) -> DataFrame:
    """Rows of a table of ``at_most`` rows in parts of about ``ROWS_A_PART``, rows equal in ``by`` (default: all columns) together.

    Grouping wide rows where they are read would hold all that one task reads,
    which for well-compressed objects is many millions.  Grouping them after
    this holds one part.  Up to ``MOST_PARTS`` parts, Spark deals rows out
    without gathering them in memory.  Less than one part is left to Spark.
    Without ``at_most`` there are ``MOST_PARTS`` parts, so that nobody has to
    count rows before a query runs.
    """
    if at_most is None:
        return rows.repartition(MOST_PARTS, *(by or rows.columns))
    if at_most < ROWS_A_PART:
        return rows.repartition(*(by or rows.columns))
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, at_most // ROWS_A_PART + 1)
    return rows.repartition(min(parts, MOST_PARTS), *(by or rows.columns))


def distinct_rows(rows: DataFrame, at_most: int | None = None) -> DataFrame:
    """Distinct rows of a table of ``at_most`` raw rows (None: unknown), each day of a site in one part.

    Tables known to be small are dealt out by whole rows, which keeps the order
    in which their values are summed.
    """
    small = at_most is not None and at_most < ROWS_A_PART
    return dealt_out(rows, at_most, None if small else SITE_DAY).distinct()


def tagged_rows(raw: DataFrame) -> DataFrame:
    """``code, source_year`` and the 24 raw text columns of the rows of accepted objects."""
    return tag_source(raw).select("code", "source_year", *catalog.RAW_COLUMNS)


def dedup_readings(raw: DataFrame) -> DataFrame:
    """Distinct raw rows per code and source year, over all 24 raw columns.

    Output: ``code, source_year`` and the 24 raw text columns.  The object name
    does not take part, so a row repeated in a re-issued object appears once.
    """
    return distinct_rows(tagged_rows(raw))


def clean_raw(raw: DataFrame) -> DataFrame:
    """Accepted, series-filtered, distinct raw rows (R before typing)."""
    tagged = series_filter(tag_source(raw))
    return distinct_rows(tagged.select("code", "source_year", *catalog.RAW_COLUMNS))


def type_readings(clean: DataFrame) -> DataFrame:
    """Typed readings from clean raw rows; unparsable text becomes NULL."""
    return clean.select(
        "code",
        "source_year",
        "state_name",
        "county_name",
        "site_num",
        finite_double("latitude").alias("latitude"),
        finite_double("longitude").alias("longitude"),
        strict_date("date_gmt").alias("date_GMT"),
        hour_of("time_gmt").alias("time_GMT"),
        finite_double("sample_measurement").alias("value"),
        finite_double("mdl").alias("mdl"),
    )


def typed_with_source_text(clean: DataFrame) -> DataFrame:
    """R plus the raw text of the fields that can fail to parse.

    Storing this one table lets both R and the quarantine report be read
    back without deduplicating the raw rows twice.
    """
    return clean.select(
        "code", "source_year", "state_name", "county_name", "site_num",
        finite_double("latitude").alias("latitude"),
        finite_double("longitude").alias("longitude"),
        strict_date("date_gmt").alias("date_GMT"),
        hour_of("time_gmt").alias("time_GMT"),
        finite_double("sample_measurement").alias("value"),
        finite_double("mdl").alias("mdl"),
        F.col("date_gmt").alias("date_gmt_text"),
        F.col("time_gmt").alias("time_gmt_text"),
        F.col("sample_measurement").alias("measurement_text"),
    )


def ingest_readings(raw: DataFrame) -> DataFrame:
    """R: one typed row per accepted, distinct, series-filtered raw row."""
    return type_readings(clean_raw(raw))


QUARANTINE_REASONS = ("null_state", "null_county", "null_site", "bad_date", "bad_hour", "bad_value")


def quarantine_bad_readings(raw: DataFrame) -> DataFrame:
    """Rows of R (before typing) that cannot take part in the joined tables, with reasons.

    Reasons, in order: ``null_state``, ``null_county``, ``null_site``,
    ``bad_date`` (missing or not a calendar date), ``bad_hour`` (missing or no
    hour 0 to 23 before ``:``), ``bad_value`` (a measurement text that is not
    a finite number).  An empty measurement alone is not a problem.
    """
    return quarantine_of(clean_raw(raw))


def quarantine_of(clean: DataFrame) -> DataFrame:
    """Quarantined rows of clean raw rows (see ``quarantine_bad_readings``)."""
    checks = [
        F.when(F.col("state_name").isNull(), F.lit("null_state")),
        F.when(F.col("county_name").isNull(), F.lit("null_county")),
        F.when(F.col("site_num").isNull(), F.lit("null_site")),
        F.when(strict_date("date_gmt").isNull(), F.lit("bad_date")),
        F.when(~valid_hour("time_gmt"), F.lit("bad_hour")),
        F.when(
            F.col("sample_measurement").isNotNull() & finite_double("sample_measurement").isNull(),
            F.lit("bad_value"),
        ),
    ]
    return (
        clean.select(
            "code", "source_year", "state_name", "county_name", "site_num", "date_gmt",
            "time_gmt", "sample_measurement",
            F.array_compact(F.array(*checks)).alias("reasons"),
        )
        .where(F.size("reasons") > 0)
    )


def quarantine_from_typed(typed: DataFrame) -> DataFrame:
    """Quarantined rows from a stored ``typed_with_source_text`` table."""
    checks = [
        F.when(F.col("state_name").isNull(), F.lit("null_state")),
        F.when(F.col("county_name").isNull(), F.lit("null_county")),
        F.when(F.col("site_num").isNull(), F.lit("null_site")),
        F.when(F.col("date_GMT").isNull(), F.lit("bad_date")),
        F.when(~F.coalesce(F.col("time_GMT").between(0, 23), F.lit(False)), F.lit("bad_hour")),
        F.when(F.col("measurement_text").isNotNull() & F.col("value").isNull(), F.lit("bad_value")),
    ]
    return (
        typed.select(
            "code", "source_year", "state_name", "county_name", "site_num",
            F.col("date_gmt_text").alias("date_gmt"), F.col("time_gmt_text").alias("time_gmt"),
            F.col("measurement_text").alias("sample_measurement"),
            F.array_compact(F.array(*checks)).alias("reasons"),
        )
        .where(F.size("reasons") > 0)
    )


def latest_revision_readings(raw: DataFrame) -> DataFrame:
    """Each hourly reading in its most recently revised version only.

    A reading is identified by code, source year, site codes, parameter, POC,
    GMT day and hour (exact text).  Rows with the latest ``date_of_last_change``
    stay (a NULL date loses to any date; all-NULL keeps all), and repeats
    across objects count once.
    """
    return latest_versions(tagged_rows(raw))


def latest_versions(rows: DataFrame, at_most: int | None = None) -> DataFrame:
    """The distinct rows of each reading that were revised last, of a table of ``at_most`` rows (None: unknown).

    All rows of a reading are brought together once.  Exact repeats are removed
    there first, so the window then sees only a reading's distinct versions.
    """
    changed = strict_date("date_of_last_change")
    latest = F.max(changed).over(Window.partitionBy(*catalog.READING_ID_COLUMNS))
    return (
        dealt_out(rows, at_most, catalog.READING_ID_COLUMNS).distinct().withColumn("_latest", latest)
        .where(F.col("_latest").isNull() | (changed == F.col("_latest")))
        .drop("_latest")
    )

"""Audits of the raw input and of R: repeats, revisions, coverage and sites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqweave import catalog
from aqweave.functions.parsing import finite_double, strict_date
from aqweave.operators.daily import not_null
from aqweave.operators.ingest import clean_raw, dealt_out, series_filter, tagged_rows
from aqweave.sources.file_names import file_name_fields, tag_source


def duplicate_rows_report(raw: DataFrame) -> DataFrame:
    """Per input object: rows, distinct rows, repeats within it, and copies elsewhere.

    ``copies_elsewhere`` counts the object's distinct rows that also occur in
    another object with the same code and year (0 for rejected objects).  The
    work is on distinct rows per object: one aggregation collapses repeats,
    a window over one distinct row's copies (bounded by the number of objects)
    finds shared rows, and a last aggregation sums per object.
    """
    accepted, code, year, _ = file_name_fields("file_name")
    per_row = raw.groupBy("file_name", *catalog.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    tagged = per_row.select("*", accepted.alias("accepted"), code.alias("code"),
                            year.alias("source_year"))
    copies = F.count(F.lit(1)).over(Window.partitionBy("code", "source_year", *catalog.RAW_COLUMNS))
    flagged = tagged.withColumn(
        "_shared", F.when(F.col("accepted") & (copies > 1), F.lit(1)).otherwise(F.lit(0))
    )
    return (
        flagged.groupBy("file_name", "accepted", "code", "source_year")
        .agg(
            F.sum("_n").alias("rows_total"),
            F.count(F.lit(1)).alias("rows_distinct"),
            F.sum("_shared").cast("long").alias("copies_elsewhere"),
        )
        .select("file_name", "accepted", "code", "source_year", "rows_total", "rows_distinct",
                (F.col("rows_total") - F.col("rows_distinct")).alias("repeats_within"),
                "copies_elsewhere")
    )


def revision_audit(raw: DataFrame) -> DataFrame:
    """Per code and source year: readings, re-issued readings and readings whose value changed.

    A NULL change date or measurement counts as a value of its own.  A reading
    has several values when its least and greatest differ.
    """
    def several(name: str) -> Column:
        return F.min(F.struct(name)) != F.max(F.struct(name))

    rows = tagged_rows(raw).select(*catalog.READING_ID_COLUMNS, "date_of_last_change", "sample_measurement")
    readings = (
        dealt_out(rows, by=catalog.READING_ID_COLUMNS)
        .groupBy(*catalog.READING_ID_COLUMNS)
        .agg(several("date_of_last_change").alias("_reissued"), several("sample_measurement").alias("_changed"))
    )
    return readings.groupBy("code", "source_year").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("_reissued").alias("reissued"),
        F.count_if("_changed").alias("changed"),
    )


def parameter_year_coverage(readings: DataFrame) -> DataFrame:
    """Per source year present in R and each loaded code: rows, sites, first and last day.

    Codes without rows that year appear with ``readings`` 0 and ``missing``
    true.  The year-by-code grid is built by exploding the fixed code list
    for each distinct year, then left-joined with the counts.
    """
    counts = (
        readings.groupBy("source_year", "code")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct(
                F.when(not_null("state_name", "county_name", "site_num"),
                       F.struct("state_name", "county_name", "site_num"))
            ).alias("sites"),
            F.min("date_GMT").alias("first_day"),
            F.max("date_GMT").alias("last_day"),
        )
    )
    code_family = F.array(*[F.struct(F.lit(c).alias("code"), F.lit(catalog.FAMILY_OF[c]).alias("family"))
                            for c in catalog.CODES])
    grid = (
        readings.select("source_year").distinct()
        .select("source_year", F.explode(code_family).alias("_cf"))
        .select("source_year", "_cf.code", "_cf.family")
    )
    return (
        grid.join(counts, ["source_year", "code"], "left")
        .select(
            "source_year", "code", "family",
            F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
            F.coalesce("sites", F.lit(0)).cast("long").alias("sites"),
            "first_day", "last_day",
            (F.coalesce("readings", F.lit(0)) == 0).alias("missing"),
        )
    )


def site_catalog(readings: DataFrame) -> DataFrame:
    """One row per site: its usual coordinates, coordinate pairs, active period, codes, rows.

    The coordinates are the most frequent non-NULL pair (ties: smaller
    latitude, then smaller longitude).  A first aggregation per site and
    coordinate pair collapses the rows, so the per-site step sees one row per
    pair even for a site with most of the data.
    """
    site = ["state_name", "county_name", "site_num"]
    per_pair = (
        readings.where(not_null(*site))
        .groupBy(*site, "latitude", "longitude")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("date_GMT").alias("_first"),
            F.max("date_GMT").alias("_last"),
            F.collect_set("code").alias("_codes"),
        )
    )
    has_pair = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    best = F.max(F.when(has_pair, F.struct(
        F.col("_n").alias("n"), (-F.col("latitude")).alias("neg_lat"),
        (-F.col("longitude")).alias("neg_lon"))))
    return (
        per_pair.groupBy(*site)
        .agg(
            best.alias("_best"),
            F.count(F.when(has_pair, F.lit(1))).alias("coordinate_pairs"),
            F.min("_first").alias("first_day"),
            F.max("_last").alias("last_day"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("_codes")))).alias("codes"),
            F.sum("_n").alias("readings"),
        )
        .select(
            *site,
            (-F.col("_best.neg_lat")).alias("latitude"),
            (-F.col("_best.neg_lon")).alias("longitude"),
            "coordinate_pairs", "first_day", "last_day", "codes", "readings",
        )
    )


def source_year_overlap(readings: DataFrame) -> DataFrame:
    """Site-days whose rows come from files of more than one source year."""
    return (
        readings.where(not_null("state_name", "county_name", "site_num", "date_GMT"))
        .groupBy("state_name", "county_name", "site_num", "date_GMT")
        .agg(
            F.array_sort(F.collect_set("source_year")).alias("source_years"),
            F.count(F.lit(1)).alias("readings"),
        )
        .where(F.size("source_years") > 1)
    )


def coordinate_drift(readings: DataFrame) -> DataFrame:
    """Sites that reported more than one coordinate pair, with when each pair was used.

    One row per site and non-NULL coordinate pair, for sites with at least two
    pairs: the pair's first and last GMT day, its rows, and ``pair_order``
    (1 for the pair first seen, ties broken by latitude then longitude).  A
    first aggregation per site and pair collapses the rows, so the window
    runs over a site's few pairs.
    """
    site = ["state_name", "county_name", "site_num"]
    pairs = (
        readings.where(not_null(*site, "latitude", "longitude"))
        .groupBy(*site, "latitude", "longitude")
        .agg(
            F.min("date_GMT").alias("first_day"),
            F.max("date_GMT").alias("last_day"),
            F.count(F.lit(1)).alias("readings"),
        )
    )
    w = Window.partitionBy(*site)
    ordered = Window.partitionBy(*site).orderBy(
        F.col("first_day").asc_nulls_last(), "latitude", "longitude")
    return (
        pairs.withColumn("_pairs", F.count(F.lit(1)).over(w))
        .where(F.col("_pairs") > 1)
        .withColumn("pair_order", F.row_number().over(ordered).cast("int"))
        .select(*site, "latitude", "longitude", "first_day", "last_day", "readings", "pair_order")
    )


def _gaps(days: DataFrame, who: list[str], start: str, end: str) -> DataFrame:
    """Runs of days missing between two of the distinct ``days`` of each ``who``."""
    prev = F.lag("date_GMT").over(Window.partitionBy(*who).orderBy("date_GMT"))
    return (
        days.withColumn("_prev", prev)
        .where(F.datediff("date_GMT", "_prev") > 1)
        .select(
            *who,
            F.date_add("_prev", 1).alias(start),
            F.date_sub("date_GMT", 1).alias(end),
            (F.datediff("date_GMT", "_prev") - 1).cast("int").alias("days"),
        )
    )


def reporting_gaps(readings: DataFrame) -> DataFrame:
    """Runs of GMT days without any usable value, per code and site, between reporting days.

    A gap lies strictly between two consecutive days on which the site
    reported a non-NULL value of the code; ``days`` is its length.  Gaps
    before the first and after the last reporting day are not counted.  The
    window runs over one site's distinct reporting days for one code.
    """
    site = ["code", "state_name", "county_name", "site_num"]
    days = readings.where(not_null(*site, "date_GMT", "value")).select(*site, "date_GMT").distinct()
    return _gaps(days, site, "gap_start", "gap_end")


def county_coverage_gaps(readings: DataFrame) -> DataFrame:
    """Runs of GMT days on which no site of a county reported a usable value of a code.

    Like ``reporting_gaps``, but a county reports if any of its rows has a
    value, whatever the site, even a NULL one.
    """
    county = ["code", "state_name", "county_name"]
    days = readings.where(not_null(*county, "date_GMT", "value")).select(*county, "date_GMT").distinct()
    return _gaps(days, county, "start_day", "end_day")


def refresh_impact(raw: DataFrame, listing: DataFrame, since: dt.datetime) -> DataFrame:
    """Daily means that objects modified at or after ``since`` add or change.

    Every distinct row remembers whether an earlier object has it too, so one
    pass gives each daily mean with and without the late objects, and copies in
    a re-issued object change nothing.  Objects missing from ``listing`` are
    not late.  ``change`` is ``added`` where only late objects have rows of the
    key, and ``changed`` where the number of values or the mean differs.
    """
    late = listing.where(F.col("last_modified") >= F.lit(since)).select(F.col("object_key").alias("file_name")).distinct()
    tagged = series_filter(tag_source(raw)).join(late.withColumn("_late", F.lit(True)), "file_name", "left")
    clean = tagged.groupBy("code", "source_year", *catalog.RAW_COLUMNS).agg(F.bool_or(F.col("_late").isNull()).alias("_old"))
    key = ["code", "source_year", "state_name", "county_name", "site_num", "date_GMT"]
    means = (
        clean.select(
            "code", "source_year", "state_name", "county_name", "site_num",
            strict_date("date_gmt").alias("date_GMT"), finite_double("sample_measurement").alias("value"), "_old",
        )
        .where(not_null(*key))
        .groupBy(*key)
        .agg(
            F.bool_or("_old").alias("_known"),
            F.avg(F.when(F.col("_old"), F.col("value"))).alias("old_mean"),
            F.avg("value").alias("new_mean"),
            F.count(F.when(F.col("_old"), F.col("value"))).alias("_old_n"),
            F.count("value").alias("new_n"),
        )
    )
    differs = (F.col("_old_n") != F.col("new_n")) | F.coalesce(F.abs(F.col("new_mean") - F.col("old_mean")) > 1e-9, F.lit(False))
    change = F.when(~F.col("_known"), "added").when(differs, "changed")
    return means.withColumn("change", change).where("change is not null").select(
        *key, "change", "old_mean", "new_mean", F.when(F.col("_known"), F.col("_old_n")).alias("old_n"), "new_n"
    )


def qualified_day_means(raw: DataFrame) -> DataFrame:
    """Daily means that hold qualified readings, with and without these.

    A qualifier marks a reading taken under special circumstances, such as a fire
    nearby.  One row per code, site and GMT day with a value that has one:
    the ``qualifiers``, how many of the day's values have one, the mean of all values
    and that of the others (NULL if there are none).  Source years are pooled.
    """
    key = ["code", *catalog.SITE_KEY, "date_GMT"]
    readings = clean_raw(raw).select(
        "code", *catalog.SITE_KEY, strict_date("date_gmt").alias("date_GMT"), finite_double("sample_measurement").alias("value"), "qualifier",
    )
    return (
        readings.where(not_null(*key, "value"))
        .groupBy(*key)
        .agg(
            F.array_sort(F.collect_set("qualifier")).alias("qualifiers"), F.count("qualifier").alias("qualified"), F.count("value").alias("n_values"),
            F.avg("value").alias("mean_value"), F.avg(F.when(F.col("qualifier").isNull(), F.col("value"))).alias("mean_without"),
        )
        .where("qualified > 0")
    )

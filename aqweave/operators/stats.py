"""Calendar statistics, rates of change, completeness and robust outliers.

All of these are keyed by parameter and site plus a period, so they are hash
aggregations with map-side partial aggregation: even a site holding a large
share of all readings is reduced to one partial row per task before the
shuffle.  Exact medians use Spark's ``percentile`` aggregate, whose buffer
holds a group's distinct values with counts, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqweave.functions.calendar import days_in_month, month_start, week_start
from aqweave.functions.parsing import finite_double, hour_of, strict_date
from aqweave.operators.daily import not_null
from aqweave.operators.ingest import clean_raw

SITE_COLUMNS = ("state_name", "county_name", "site_num")


def _sited(readings: DataFrame, *extra: str) -> DataFrame:
    return readings.where(not_null(*SITE_COLUMNS, "date_GMT", *extra))


def _summary() -> list[Column]:
    return [
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.stddev_samp("value").alias("stddev"),
    ]


def period_stats(readings: DataFrame, period: Column, period_name: str,
                 extra_not_null: tuple[str, ...] = ()) -> DataFrame:
    """Count, mean, min, max and sample standard deviation per code, site and period.

    Source years are pooled; every row of R counts.  ``n`` counts non-NULL
    values; the statistics are NULL when ``n`` is 0 and ``stddev`` when ``n`` < 2.
    """
    return (
        _sited(readings, *extra_not_null)
        .withColumn(period_name, period)
        .groupBy("code", *SITE_COLUMNS, period_name)
        .agg(*_summary())
    )


def weekly_stats(readings: DataFrame) -> DataFrame:
    """Statistics per code, site and GMT week (weeks start on Monday)."""
    return period_stats(readings, week_start("date_GMT"), "week_start")


def monthly_stats(readings: DataFrame) -> DataFrame:
    """Statistics per code, site and calendar month over all hourly values."""
    return period_stats(readings, month_start("date_GMT"), "month_start")


def hour_of_day_stats(readings: DataFrame) -> DataFrame:
    """Statistics per code, site and GMT hour of the day, across all days."""
    return period_stats(readings, F.col("time_GMT"), "time_GMT", ("time_GMT",))


def month_of_year_stats(readings: DataFrame) -> DataFrame:
    """Statistics per code, site and calendar month of the year, across years."""
    return period_stats(readings, F.month("date_GMT"), "month_of_year")


def local_hour_profile(raw: DataFrame) -> DataFrame:
    """Daily cycle per code and site in local time, working days apart from weekends.

    People and traffic follow the local clock, which R leaves out, so this reads
    raw rows.  ``relative_level`` is the mean divided by the site's mean over all
    its hours of the same code (NULL if that is 0): above 1 on working mornings
    and not on Sundays points to traffic.
    """
    site = ["code", *SITE_COLUMNS]
    local_date = strict_date("date_local")
    weekend = F.dayofweek(local_date).isin(1, 7)
    readings = clean_raw(raw).select(
        *site, F.when(weekend, "weekend").when(~weekend, "weekday").alias("day_type"), hour_of("time_local").alias("hour_local"),
        finite_double("sample_measurement").alias("value"),
    )
    hours = (
        readings.where(not_null(*SITE_COLUMNS, "day_type", "value") & F.col("hour_local").between(0, 23))
        .groupBy(*site, "day_type", "hour_local").agg(F.count("value").alias("n"), F.avg("value").alias("mean_value"))
    )
    # At most 48 rows per site and code are left for the window.
    whole = Window.partitionBy(*site)
    overall = F.sum(F.col("mean_value") * F.col("n")).over(whole) / F.sum("n").over(whole)
    return hours.withColumn("_overall", overall).select(
        *site, "day_type", "hour_local", "n", "mean_value", F.when(F.col("_overall") != 0, F.col("mean_value") / F.col("_overall")).alias("relative_level"),
    )


GRAINS = ("day", "week", "month")


def _period_start(grain: str) -> Column:
    if grain == "day":
        return F.col("date_GMT")
    if grain == "week":
        return week_start("date_GMT")
    if grain == "month":
        return month_start("date_GMT")
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def change_rate(readings: DataFrame, grain: str = "day") -> DataFrame:
    """Change of each parameter's period mean at each site since the previous reported period.

    Periods without a non-NULL value are skipped, so gaps are allowed;
    ``periods_elapsed`` counts whole grain units between the two starts.  The
    window runs over one site's period means, already aggregated, so its
    partitions hold at most one row per period.
    """
    start = _period_start(grain)
    means = (
        _sited(readings)
        .where(F.col("value").isNotNull())
        .withColumn("period_start", start)
        .groupBy("code", *SITE_COLUMNS, "period_start")
        .agg(F.avg("value").alias("mean_value"))
    )
    w = Window.partitionBy("code", *SITE_COLUMNS).orderBy("period_start")
    prev_start = F.lag("period_start").over(w)
    prev_mean = F.lag("mean_value").over(w)
    with_prev = means.withColumn("prev_period_start", prev_start).withColumn("prev_mean", prev_mean)
    days = F.datediff("period_start", "prev_period_start")
    if grain == "day":
        elapsed = days
    elif grain == "week":
        elapsed = F.floor(days / 7)
    else:
        elapsed = F.round(F.months_between("period_start", "prev_period_start"))
    change = F.col("mean_value") - F.col("prev_mean")
    return with_prev.select(
        "code", *SITE_COLUMNS, "period_start", "mean_value", "prev_period_start", "prev_mean",
        elapsed.cast("int").alias("periods_elapsed"),
        change.alias("change"),
        F.when(elapsed != 0, change / elapsed).alias("change_per_period"),
        F.when(F.col("prev_mean") != 0, change / F.col("prev_mean")).alias("relative_change"),
    )


def data_completeness(readings: DataFrame) -> DataFrame:
    """Share of a month's hours with a usable value, per code, site and month.

    Two instruments reporting the same hour count once.  Hours are gathered day
    by day first, so that days are shuffled and not their hours.  A set of hours
    ignores repeated rows, which lets Spark leave out the costly repeat check.
    """
    usable_hours = F.collect_set(F.when(F.col("value").isNotNull(), F.col("time_GMT")))
    return (
        _sited(readings, "time_GMT")
        .groupBy("code", *SITE_COLUMNS, "date_GMT")
        .agg(F.size(usable_hours).alias("_hours"))
        .groupBy("code", *SITE_COLUMNS, month_start("date_GMT").alias("month_start"))
        .agg(F.sum("_hours").alias("hours_reported"))
        .withColumn("hours_in_month", (days_in_month("month_start") * 24).cast("int"))
        .withColumn("completeness", F.col("hours_reported") / F.col("hours_in_month"))
    )


def annual_site_summary(readings: DataFrame) -> DataFrame:
    """Yearly summary per code and site over non-NULL values (year of the GMT date)."""
    return (
        _sited(readings)
        .where(F.col("value").isNotNull())
        .withColumn("year", F.year("date_GMT"))
        .groupBy("code", *SITE_COLUMNS, "year")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.count_distinct("date_GMT").alias("days"),
            F.min("date_GMT").alias("first_day"),
            F.max("date_GMT").alias("last_day"),
        )
    )


def below_detection_share(readings: DataFrame) -> DataFrame:
    """Share of pollutant readings below their detection limit per code, site and month."""
    return (
        _sited(readings, "value", "mdl")
        .withColumn("month_start", month_start("date_GMT"))
        .groupBy("code", *SITE_COLUMNS, "month_start")
        .agg(
            F.count(F.lit(1)).alias("with_mdl"),
            F.count(F.when(F.col("value") < F.col("mdl"), F.lit(1))).alias("below"),
        )
        .withColumn("share_below", F.col("below") / F.col("with_mdl"))
    )


def sensor_anomalies(readings: DataFrame, k: float = 5.0) -> DataFrame:
    """Readings far from their site's median that month, measured in median absolute deviations.

    Per code, site and month: the median of the values and the median of
    absolute deviations from it (exact).  A reading is flagged when the MAD is
    positive and its deviation exceeds ``k`` MADs; ``score`` is deviation / MAD.
    The group statistics are small tables joined back on the group key;
    adaptive execution broadcasts them when their measured size allows.
    """
    group = ["code", *SITE_COLUMNS, "_month"]
    base = _sited(readings, "value").withColumn("_month", month_start("date_GMT"))
    medians = base.groupBy(*group).agg(F.percentile("value", 0.5).alias("median"))
    with_median = base.join(medians, group)
    deviation = F.abs(F.col("value") - F.col("median"))
    mads = with_median.groupBy(*group).agg(F.percentile(deviation, 0.5).alias("mad"))
    flagged = (
        with_median.join(mads.where(F.col("mad") > 0), group)
        .withColumn("_dev", deviation)
        .where(F.col("_dev") > F.lit(float(k)) * F.col("mad"))
    )
    return flagged.select(
        "code", *SITE_COLUMNS, "date_GMT", "time_GMT", "value", "median", "mad",
        (F.col("_dev") / F.col("mad")).alias("score"),
    )


def monthly_percentiles_approx(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 98th percentiles per code, site and month.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so it
    aggregates partially on every task and its memory does not grow with the
    group.  With ``accuracy`` 10,000 the rank error is at most n / 10,000,
    which is exact for groups under 10,000 values and well inside 1 % beyond.
    """
    pct = F.percentile_approx("value", [0.5, 0.9, 0.98], accuracy)
    return (
        _sited(readings, "value")
        .withColumn("month_start", month_start("date_GMT"))
        .groupBy("code", *SITE_COLUMNS, "month_start")
        .agg(F.count("value").alias("n"), pct.alias("_p"))
        .select("code", *SITE_COLUMNS, "month_start", "n",
                F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p98"))
    )


def approx_distinct_exact_when_small(df: DataFrame, group_cols, item: Column, name: str,
                                     rsd: float = 0.01, exact_below: int = 1_000) -> DataFrame:
    """Distinct count of ``item`` per group: HyperLogLog++, exact for small groups.

    Groups whose sketch estimate is under ``exact_below`` are recounted
    exactly (their distinct items are few, so the recount is cheap); larger
    groups keep the sketch, whose relative standard error is ``rsd``.
    """
    group_cols = list(group_cols)
    est = df.groupBy(*group_cols).agg(F.approx_count_distinct(item, rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(*group_cols)
    exact = (
        df.join(small, group_cols, "left_semi")
        .groupBy(*group_cols)
        .agg(F.count_distinct(item).alias("_exact"))
    )
    return (
        est.join(exact, group_cols, "left")
        .select(*group_cols, F.coalesce("_exact", "_est").alias(name))
    )


def distinct_sites_approx(readings: DataFrame) -> DataFrame:
    """Approximate distinct sites and site-hours per code and month (exact when small)."""
    base = (
        readings.where(not_null("value", *SITE_COLUMNS, "date_GMT", "time_GMT"))
        .withColumn("month_start", month_start("date_GMT"))
    )
    site = F.struct(*SITE_COLUMNS)
    site_hour = F.struct(*SITE_COLUMNS, "date_GMT", "time_GMT")
    sites = approx_distinct_exact_when_small(base, ["code", "month_start"], site, "sites")
    hours = approx_distinct_exact_when_small(base, ["code", "month_start"], site_hour, "site_hours")
    return sites.join(hours, ["code", "month_start"]).select("code", "month_start", "sites", "site_hours")

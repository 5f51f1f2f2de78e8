"""Public summaries of pollutant levels: air quality index, county reports, current levels and yearly ozone figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqweave import catalog
from aqweave.operators.daily import not_null
from aqweave.operators.hourly import date_and_hour, site_hourly_means
from aqweave.operators.warnings import site_daily_means

OZONE_CODE = "44201"
FINE_PARTICULATE_CODE = "88101"
CATEGORIES = ("good", "fair", "poor", "very poor", "severe")


def _ranges(breakpoints: DataFrame) -> DataFrame:
    """One row per code: its daily concentration ranges, lowest first, one for each lower end."""
    each = (
        breakpoints.where((F.col("averaging") == "day") & (F.col("conc_high") > F.col("conc_low")))
        .groupBy(F.col("parameter_code").alias("code"), "conc_low")
        .agg(F.min_by(F.struct("conc_high", "index_low", "index_high", "category"), "breakpoint_id").alias("_r"))
    )
    return each.groupBy("code").agg(F.array_sort(F.collect_list(F.struct("conc_low", "_r.*"))).alias("_ranges"))


def daily_aqi(readings: DataFrame, breakpoints: DataFrame) -> DataFrame:
    """Air quality index and category of each site-day and pollutant, from its daily mean.

    ``breakpoints`` maps concentration ranges to index ranges.  A mean takes
    the range with the highest lower end it reaches, or the lowest range if it
    reaches none, and its index is interpolated inside that range and never
    leaves it: a mean between two ranges gets the upper index of the lower
    one.  Codes without a daily range give no rows.
    """
    level = F.round("daily_mean", 9)
    reached = F.filter("_ranges", lambda r: r["conc_low"] <= level)
    ranged = (
        site_daily_means(readings).where("daily_mean is not null")
        .join(_ranges(breakpoints), "code")
        .withColumn("_r", F.coalesce(F.try_element_at(reached, F.lit(-1)), F.col("_ranges")[0]))
    )
    low, high = F.col("_r.index_low"), F.col("_r.index_high")
    inside = low + (high - low) * (level - F.col("_r.conc_low")) / (F.col("_r.conc_high") - F.col("_r.conc_low"))
    return ranged.select(
        "code", *catalog.SITE_KEY, "date_GMT", "daily_mean", "_r.category",
        F.greatest(low.cast("double"), F.least(high.cast("double"), inside)).alias("aqi"),
    )


def ozone_design_values(readings: DataFrame) -> DataFrame:
    """Yearly ozone figures per site, as air-quality standards define them.

    An eight-hour mean covers an hour and the seven after it and needs six
    hourly values; it belongs to the day of its first hour, which may itself
    have no value.  Per site and year: ``days`` with such a mean, the highest
    and fourth-highest daily maximum, and ``design_value``, the mean of the
    fourth-highest over three years in a row (NULL unless all three have one).

    Source years are pooled.  Hourly means come first, so a window never holds
    more than the hours of one site's calendar.
    """
    site = list(catalog.SITE_KEY)
    hourly = (
        readings.where((F.col("code") == OZONE_CODE) & not_null(*site, "date_GMT", "value") & F.col("time_GMT").between(0, 23))
        .groupBy(*site, "date_GMT", "time_GMT")
        .agg(F.avg("value").alias("_v"))
        .select(*site, (F.unix_date("date_GMT") * 24 + F.col("time_GMT")).alias("_h"), "_v")
    )
    # A mean may start up to two hours before the first of its six values.
    starts = hourly.select(*site, F.explode(F.array(*[
        F.struct((F.col("_h") - back).alias("_h"), (F.col("_v") if back == 0 else F.lit(None).cast("double")).alias("_v"))
        for back in range(3)
    ])).alias("_s")).select(*site, "_s.*")
    eight = Window.partitionBy(*site).orderBy("_h").rangeBetween(0, 7)
    daily = (
        starts.select(*site, "_h", F.count("_v").over(eight).alias("_n"), F.avg("_v").over(eight).alias("_mean"))
        .where("_n >= 6")
        .groupBy(*site, F.date_from_unix_date(F.floor(F.col("_h") / 24).cast("int")).alias("_day"))
        .agg(F.max("_mean").alias("_max"))
    )
    yearly = daily.groupBy(*site, F.year("_day").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.max("_max").alias("highest"),
        F.try_element_at(F.sort_array(F.collect_list("_max"), asc=False), F.lit(4)).alias("fourth_highest"),
    )
    three = Window.partitionBy(*site).orderBy("year").rangeBetween(-2, 0)
    return yearly.withColumn(
        "design_value", F.when(F.count("fourth_highest").over(three) == 3, F.avg("fourth_highest").over(three))
    )


def particulate_design_values(readings: DataFrame, least_hours: int = 18) -> DataFrame:
    """Yearly fine particulate figures per site, as air-quality standards define them.

    A day counts when ``least_hours`` of its hours have a value.  Per site and
    year: ``days`` and ``quarters`` with such a day, ``annual_mean`` (the mean of the
    quarters' means, so that a busy quarter weighs no more than others) and
    ``p98``, the day below which 98 % of the year's days lie.  The design values
    are their means over three years in a row (NULL unless all three have one).
    Source years are pooled.
    """
    site = list(catalog.SITE_KEY)
    days = (
        readings.where((F.col("code") == FINE_PARTICULATE_CODE) & not_null(*site, "date_GMT", "value") & F.col("time_GMT").between(0, 23))
        .groupBy(*site, "date_GMT").agg(F.avg("value").alias("_mean"), F.count_distinct("time_GMT").alias("_hours"))
        .where(F.col("_hours") >= least_hours)
    )
    quarters = days.groupBy(*site, F.year("date_GMT").alias("year"), F.quarter("date_GMT").alias("_q")).agg(
        F.avg("_mean").alias("_quarter"), F.collect_list("_mean").alias("_days")
    )
    yearly = quarters.groupBy(*site, "year").agg(
        F.sort_array(F.flatten(F.collect_list("_days"))).alias("_days"), F.count(F.lit(1)).alias("quarters"), F.avg("_quarter").alias("annual_mean")
    )
    place = F.expr("size(_days) * 98 div 100 + 1").cast("int")
    three = Window.partitionBy(*site).orderBy("year").rangeBetween(-2, 0)

    def three_years(name: str) -> Column:
        return F.when(F.count(name).over(three) == 3, F.avg(name).over(three))

    return yearly.withColumn("p98", F.try_element_at("_days", place)).select(
        *site, "year", F.size("_days").cast("long").alias("days"), "quarters", "annual_mean", "p98",
        three_years("annual_mean").alias("annual_design_value"), three_years("p98").alias("daily_design_value"),
    )


def county_air_report(daily_index: DataFrame) -> DataFrame:
    """Yearly report per county: days in each category, median and worst index, and the pollutant most often to blame.

    ``daily_index`` is the result of ``daily_aqi``.  Each day of a county is
    judged by its worst site and pollutant (on ties the least code, then site).
    ``max_day`` is the first of the worst days, and ``main_code`` the code that
    was worst on most days, the least on ties.  The first aggregation leaves one
    row per county and day, so a county with very many sites is no larger than
    others afterwards.
    """
    worst = F.min(F.struct((-F.round("aqi", 6)).alias("minus"), "code", "site_num", "category")).alias("_w")
    days = (
        daily_index.groupBy("state_name", "county_name", "date_GMT").agg(worst)
        .select("state_name", "county_name", "date_GMT", F.year("date_GMT").alias("year"), (-F.col("_w.minus")).alias("aqi"), "_w.code", "_w.category")
    )

    def days_in(category: str) -> Column:
        return F.count(F.when(F.col("category") == category, F.lit(1))).alias(f"{category.replace(' ', '_')}_days")

    first_worst = F.min(F.struct(-F.col("aqi"), "date_GMT"))["date_GMT"]
    return days.groupBy("state_name", "county_name", "year").agg(
        F.count(F.lit(1)).alias("days"), *map(days_in, CATEGORIES), F.percentile("aqi", 0.5).alias("median_aqi"),
        F.max("aqi").alias("max_aqi"), first_worst.alias("max_day"), F.mode("code", deterministic=True).alias("main_code"),
    )


def particulate_nowcast(readings: DataFrame) -> DataFrame:
    """Current particulate level per site and hour, from that hour and the eleven before it.

    Recent hours weigh more the faster levels change: an hour ``i`` hours ago
    weighs ``w ** i``, where ``w`` is the lowest of the hourly means divided by the
    highest, and at least one half.  An hour has a row when two of the last three
    hours have a value, even if it has none itself.  Source years are pooled.

    Hourly means come first, so the window holds one site's hours for one code.
    """
    site = ["code", *catalog.SITE_KEY]
    hourly = site_hourly_means(readings.where(F.col("code").isin(*catalog.codes_of("particulates"))))
    # An hour without a value can only have a row right after one that has.
    hour_after = F.struct((F.col("_h") + 1).alias("_h"), F.lit(None).cast("double").alias("_v"))
    hours = hourly.select(*site, F.explode(F.array(F.struct("_h", "_v"), hour_after)).alias("_s")).select(*site, "_s.*")
    by_hour = Window.partitionBy(*site).orderBy("_h")
    value = F.when(F.col("_v").isNotNull(), F.struct("_h", "_v"))
    rows = hours.select(
        *site, "_h", "_v", F.count("_v").over(by_hour.rangeBetween(0, 0)).alias("_now"),
        F.count("_v").over(by_hour.rangeBetween(-2, 0)).alias("_last3"), F.collect_list(value).over(by_hour.rangeBetween(-11, 0)).alias("_c"),
    ).where("_last3 >= 2 and (_v is not null or _now = 0)")
    low, high = F.array_min(F.transform("_c", lambda c: c["_v"])), F.array_max(F.transform("_c", lambda c: c["_v"]))
    rows = rows.withColumn("_low", low).withColumn("_high", high)
    rows = rows.withColumn("_w", F.when(F.col("_high") > 0, F.greatest(F.col("_low") / F.col("_high"), F.lit(0.5))).otherwise(1.0))

    def weighed(what) -> Column:
        return F.aggregate("_c", F.lit(0.0), lambda total, c: total + F.pow("_w", F.col("_h") - c["_h"]) * what(c))

    level = weighed(lambda c: c["_v"]) / weighed(lambda c: F.lit(1.0))
    return rows.select(
        *site, *date_and_hour(F.col("_h")), F.size("_c").alias("hours"), F.greatest("_low", F.least("_high", level)).alias("nowcast"),
    )

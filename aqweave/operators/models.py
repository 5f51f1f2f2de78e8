"""Pollutant-weather relations over the daily joined tables.

Each analysis aggregates sufficient statistics per group in one pass (with
map-side partial aggregation) and turns the few resulting numbers into
coefficients; the rows never leave the executors.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqweave import catalog
from aqweave.operators.daily import not_null

WEATHER_MEASURES = tuple(f"{catalog.COLUMN_OF[c]}_avg" for c in catalog.codes_of("weather"))


def pollutant_measures(family: str) -> tuple[str, ...]:
    return tuple(f"{catalog.COLUMN_OF[c]}_avg" for c in catalog.codes_of(family))


def _pearson(x, y):
    """Pearson correlation that gives NULL, not an error, when a side is constant."""
    return F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))


def _pairs(daily: DataFrame, family: str, group) -> DataFrame:
    """One row per site-day and (pollutant, weather) pair where both values are present.

    Turning the pairs into rows keeps the following aggregation narrow (a few
    aggregates per group instead of hundreds in one row), so it stays inside
    whole-stage code generation; partial aggregation then collapses each
    pair per task before the shuffle.
    """
    structs = [
        F.struct(F.lit(p).alias("pollutant"), F.lit(w).alias("weather"),
                 F.col(p).alias("x"), F.col(w).alias("y"))
        for p in pollutant_measures(family) for w in WEATHER_MEASURES
    ]
    return (
        daily.select(*group, F.explode(F.array(*structs)).alias("_s"))
        .select(*group, "_s.*")
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    )


def pollutant_weather_correlation(daily_gases: DataFrame, daily_particulates: DataFrame) -> DataFrame:
    """Pearson correlation of each pollutant with each weather mean per site.

    ``n`` counts site-day rows where both are non-NULL; ``r`` is NULL when
    ``n`` < 3 or either side is constant.  Pairs without such rows are left out.
    """
    group = ["state_name", "county_name", "site_num"]
    pairs = _pairs(daily_gases, "gases", group).unionByName(_pairs(daily_particulates, "particulates", group))
    stats = pairs.groupBy(*group, "pollutant", "weather").agg(
        F.count(F.lit(1)).alias("n"),
        _pearson(F.col("x"), F.col("y")).alias("_r"),
        (F.min("x") < F.max("x")).alias("_x_varies"),
        (F.min("y") < F.max("y")).alias("_y_varies"),
    )
    return stats.select(
        *group, "pollutant", "weather", "n",
        F.when((F.col("n") >= 3) & F.col("_x_varies") & F.col("_y_varies"), F.col("_r")).alias("r"),
    )


def pollutant_by_weather_band(daily_gases: DataFrame, daily_particulates: DataFrame,
                              width: int = 10) -> DataFrame:
    """Mean pollutant level per daily temperature band of ``width`` degrees, all sites pooled."""
    def banded(daily: DataFrame, family: str) -> DataFrame:
        measures = pollutant_measures(family)
        wide = (
            daily.where(F.col("temperature_avg").isNotNull())
            .withColumn("band_low", (F.floor(F.col("temperature_avg") / width) * width).cast("int"))
            .groupBy("band_low")
            .agg(*[x for m in measures for x in (F.count(m).alias(f"n|{m}"), F.avg(m).alias(f"v|{m}"))])
        )
        rows = [F.struct(F.lit(m).alias("pollutant"), F.col(f"`n|{m}`").alias("site_days"),
                         F.col(f"`v|{m}`").alias("mean_value")) for m in measures]
        return wide.select("band_low", F.explode(F.array(*rows)).alias("_s")).select("band_low", "_s.*")

    out = banded(daily_gases, "gases").unionByName(banded(daily_particulates, "particulates"))
    return out.where(F.col("site_days") > 0).select("pollutant", "band_low", "site_days", "mean_value")


REGRESSION_DDL = (
    "pollutant string, n bigint, intercept double, b_pressure double, b_humidity double, "
    "b_temperature double, b_winds double, r2 double"
)


def _regression_moments(daily: DataFrame, family: str) -> DataFrame:
    """Count, means and co-moments of (weather..., pollutant), one row per pollutant.

    One global aggregation per family computes the statistics of all its
    pollutants at once; each pollutant uses only its complete rows.
    """
    x = list(WEATHER_MEASURES)
    aggs, rows = [], []
    for p in pollutant_measures(family):
        complete = F.col(p).isNotNull()
        for w in x:
            complete = complete & F.col(w).isNotNull()
        vars_ = x + [p]
        fields = [F.lit(p).alias("pollutant"), F.col(f"`{p}|n`").alias("n")]
        aggs.append(F.count(F.when(complete, F.lit(1))).alias(f"{p}|n"))
        for i, v in enumerate(vars_):
            aggs.append(F.avg(F.when(complete, F.col(v))).alias(f"{p}|m{i}"))
            fields.append(F.col(f"`{p}|m{i}`").alias(f"m{i}"))
        for i, a in enumerate(vars_):
            for j in range(i, len(vars_)):
                b = vars_[j]
                aggs.append(F.covar_pop(F.when(complete, F.col(a)), F.when(complete, F.col(b)))
                            .alias(f"{p}|c{i}_{j}"))
                fields.append(F.col(f"`{p}|c{i}_{j}`").alias(f"c{i}_{j}"))
        rows.append(F.struct(*fields))
    return daily.agg(*aggs).select(F.explode(F.array(*rows)).alias("_s")).select("_s.*")


def _solve(row) -> tuple:
    n = int(row["n"])
    k = len(WEATHER_MEASURES)
    empty = (row["pollutant"], n, None, None, None, None, None, None)
    if n < 6:
        return empty
    cov = np.zeros((k + 1, k + 1))
    for i in range(k + 1):
        for j in range(i, k + 1):
            v = row[f"c{i}_{j}"]
            if v is None:
                return empty
            cov[i, j] = cov[j, i] = v
    sxx, sxy, syy = cov[:k, :k], cov[:k, k], cov[k, k]
    scale = np.sqrt(np.diag(sxx))
    if np.any(scale <= 0):
        return empty
    corr = sxx / np.outer(scale, scale)
    if np.linalg.cond(corr) > 1e12:
        return empty
    beta = np.linalg.solve(sxx, sxy)
    means = [row[f"m{i}"] for i in range(k + 1)]
    intercept = means[k] - float(np.dot(beta, means[:k]))
    r2 = float(beta @ sxy / syy) if syy > 0 else None
    vals = [float(b) for b in beta]
    if not all(math.isfinite(v) for v in vals + [intercept]):
        return empty
    return (row["pollutant"], n, intercept, *vals, r2)


def pollutant_weather_regression(spark: SparkSession, daily_gases: DataFrame,
                                 daily_particulates: DataFrame) -> DataFrame:
    """Least-squares fit of each pollutant's daily mean on the four daily weather means.

    Spark computes, per pollutant, the count, means and population
    co-moments of the complete rows (numerically stable, mergeable
    aggregates); the 5-by-5 normal equations of the centred problem are then
    solved for seven pollutants, a fixed handful of numbers.  Coefficients
    and ``r2`` are NULL when fewer than 6 rows are complete or the weather
    columns are collinear (no unique minimiser).
    """
    moments = _regression_moments(daily_gases, "gases").unionByName(
        _regression_moments(daily_particulates, "particulates"))
    solved = [_solve(r.asDict()) for r in moments.collect()]
    return spark.createDataFrame(solved, REGRESSION_DDL)


def weather_adjusted_trend(spark: SparkSession, daily_gases: DataFrame, daily_particulates: DataFrame) -> DataFrame:
    """Monthly level of each pollutant per county, as observed and with the influence of weather taken out.

    The weather's part is what ``pollutant_weather_regression`` gives a month
    beyond the average weather of all rows; only rows with the pollutant and all
    four weather means count.  The fit is linear, so monthly means suffice to
    adjust a month.  ``adjusted`` is NULL where the regression has no solution.
    """
    def monthly(daily: DataFrame, family: str) -> DataFrame:
        month = ["state_name", "county_name", "GMT_year", "GMT_month"]
        measures = list(pollutant_measures(family))
        return (
            daily.select(*month, *WEATHER_MEASURES, *measures)
            .unpivot([*month, *WEATHER_MEASURES], measures, "pollutant", "value")
            .where(not_null("value", *WEATHER_MEASURES))
            .groupBy("pollutant", *month)
            .agg(F.count(F.lit(1)).alias("site_days"), F.avg("value").alias("observed"), *[F.avg(w).alias(w) for w in WEATHER_MEASURES])
        )

    months = monthly(daily_gases, "gases").unionByName(monthly(daily_particulates, "particulates"))
    fitted = pollutant_weather_regression(spark, daily_gases, daily_particulates)
    overall = months.groupBy("pollutant").agg((F.sum(F.col("observed") * F.col("site_days")) / F.sum("site_days")).alias("_overall"))
    expected = F.col("intercept")
    for weight, w in zip(("b_pressure", "b_humidity", "b_temperature", "b_winds"), WEATHER_MEASURES):
        expected = expected + F.col(weight) * F.col(w)
    return months.join(F.broadcast(fitted), "pollutant").join(F.broadcast(overall), "pollutant").select(
        F.regexp_replace("pollutant", "_avg$", "").alias("pollutant"), "state_name", "county_name", "GMT_year", "GMT_month",
        "site_days", "observed", (F.col("observed") - expected + F.col("_overall")).alias("adjusted"),
    )


# Pairs of neighbouring days that a site needs before a fit is used.
LEVEL_PAIRS = 7
WEATHER_PAIRS = 60


def _with_forecast(days: DataFrame, who: list[str]) -> DataFrame:
    """Add ``forecast``, the expected ``value`` of the day after each row, from this and earlier rows only.

    A first line, fitted to all neighbouring days so far, leads from one day's
    level to the next (the level itself, while there are few such days).  What
    it missed on earlier days is then fitted to the weather of the day before,
    one weather measure after the other.  All steps are running sums over one
    sort of a site's days.
    """
    order = Window.partitionBy(*who).orderBy("date_GMT")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    follows = F.datediff("date_GMT", F.lag("date_GMT").over(order)) == 1

    def day_before(name: str) -> Column:
        return F.when(follows, F.lag(name).over(order))

    def line(y: str, x: str, at: str, pairs: int) -> Column:
        """The value at ``at`` of the line fitted to all pairs of ``y`` and ``x`` so far; NULL if they are too few."""
        fitted = F.regr_intercept(y, x).over(so_far) + F.regr_slope(y, x).over(so_far) * F.col(at)
        return F.when(F.regr_count(y, x).over(so_far) >= pairs, fitted)

    out = days.withColumn("_x", day_before("value"))
    out = out.withColumn("forecast", F.coalesce(line("value", "_x", "value", LEVEL_PAIRS), "value"))
    for w in WEATHER_MEASURES:
        out = out.withColumns({"_x": day_before(w), "_missed": F.col("value") - day_before("forecast")})
        out = out.withColumn("forecast", F.col("forecast") + F.coalesce(line("_missed", "_x", w, WEATHER_PAIRS), F.lit(0.0)))
    return out.drop("_x", "_missed")


def next_day_forecast(daily_gases: DataFrame, daily_particulates: DataFrame) -> DataFrame:
    """Forecast of each pollutant at each site for the day after its latest daily mean.

    The forecast follows from the latest mean and that day's weather, by what
    the site's earlier days show (see ``_with_forecast``).  Output: site,
    pollutant, ``last_day``, ``forecast_day``, ``history_days``,
    ``last_value``, ``forecast`` and the last day's weather.
    """
    who = [*catalog.SITE_KEY, "pollutant"]

    def long_form(daily: DataFrame, family: str) -> DataFrame:
        measures = list(pollutant_measures(family))
        keep = daily.select(*catalog.SITE_KEY, "date_GMT", *WEATHER_MEASURES, *measures)
        return keep.unpivot([*catalog.SITE_KEY, "date_GMT", *WEATHER_MEASURES], measures, "pollutant", "value").where("value is not null")

    values = long_form(daily_gases, "gases").unionByName(long_form(daily_particulates, "particulates"))
    # Two source years can give two rows for one site-day; pool them first.
    per_day = values.groupBy(*who, "date_GMT").agg(F.avg("value").alias("value"), *[F.avg(w).alias(w) for w in WEATHER_MEASURES])
    order = Window.partitionBy(*who).orderBy("date_GMT")
    placed = _with_forecast(per_day, who).withColumns({"history_days": F.row_number().over(order), "_next": F.lead("date_GMT").over(order)})
    return placed.where("_next is null").select(
        *who, F.col("date_GMT").alias("last_day"), F.date_add("date_GMT", 1).alias("forecast_day"), "history_days",
        F.col("value").alias("last_value"), "forecast", *WEATHER_MEASURES,
    )


def forecast_accuracy(readings: DataFrame, held_out_days: int = 365) -> DataFrame:
    """Mean absolute error of the next-day forecast per pollutant code, beside that of repeating the last value.

    Judged on the last ``held_out_days`` calendar days with data, wherever a
    site has a mean on the day and on the day before.  A forecast never uses
    its own day or later ones.
    """
    pollutants = catalog.codes_of("gases") + catalog.codes_of("particulates")
    names = {c: f"{catalog.COLUMN_OF[c]}_avg" if c in catalog.codes_of("weather") else c for c in catalog.CODES}
    day = [*catalog.SITE_KEY, "date_GMT"]
    wide = readings.where(not_null(*day)).groupBy(*day).agg(
        *[F.avg(F.when(F.col("code") == c, F.col("value"))).alias(name) for c, name in names.items()]
    )
    values = wide.unpivot([*day, *WEATHER_MEASURES], list(pollutants), "code", "value").where("value is not null")
    who = ["code", *catalog.SITE_KEY]
    order = Window.partitionBy(*who).orderBy("date_GMT")
    follows = F.datediff("date_GMT", F.lag("date_GMT").over(order)) == 1
    errors = _with_forecast(values, who).select(
        "code", "date_GMT",
        F.when(follows, F.abs(F.lag("forecast").over(order) - F.col("value"))).alias("_error"),
        F.when(follows, F.abs(F.lag("value").over(order) - F.col("value"))).alias("_repeat"),
    )
    # One row per code and calendar day is left, few enough to look for the latest day among them.
    by_day = errors.groupBy("code", "date_GMT").agg(F.count("_error").alias("n"), F.sum("_error").alias("_error"), F.sum("_repeat").alias("_repeat"))
    latest = by_day.withColumn("_latest", F.max("date_GMT").over(Window.partitionBy()))
    return (
        latest.where((F.col("n") > 0) & (F.col("date_GMT") > F.date_sub("_latest", held_out_days)))
        .groupBy("code")
        .agg(F.sum("n").alias("n"), (F.sum("_error") / F.sum("n")).alias("mae"), (F.sum("_repeat") / F.sum("n")).alias("repeat_mae"))
    )

"""Daily alignment: per-site daily means, wide family tables and joined tables.

The joined daily tables pair each site-day's weather with one pollutant
family.  Rather than a chain of full outer joins (one shuffle per link, since
a full outer join loses its partitioning), every wide table here is a single
conditional aggregation over R: one hash-partitioned shuffle with map-side
partial aggregation.  Presence of a family is tested with ``bool_or`` over the
codes, so a site-day whose weather rows are all NULL still pairs with its gas
rows, exactly as an inner join of the two family tables would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqweave import catalog


def not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _mean_of(code: str) -> Column:
    return F.avg(F.when(F.col("code") == code, F.col("value"))).alias(f"{catalog.COLUMN_OF[code]}_avg")


def daily_mean(readings: DataFrame) -> DataFrame:
    """Mean of each parameter per site and GMT day, kept apart by source year.

    Rows with a NULL site or day are left out.  ``mean_value`` averages the
    non-NULL values (NULL when none); ``n_values`` counts them.
    """
    keys = ("code", *catalog.DAILY_KEY)
    return (
        readings.where(not_null(*catalog.DAILY_KEY))
        .groupBy(*keys)
        .agg(F.avg("value").alias("mean_value"), F.count("value").alias("n_values"))
    )


def daily_wide(readings: DataFrame, family: str) -> DataFrame:
    """One family's daily means side by side, one row per site-day with a row of the family."""
    codes = catalog.codes_of(family)
    return (
        readings.where(F.col("code").isin(*codes) & not_null(*catalog.DAILY_KEY))
        .groupBy(*catalog.DAILY_KEY)
        .agg(*[_mean_of(c) for c in codes])
    )


def _joined_means(readings: DataFrame, family: str, key: tuple[str, ...]) -> DataFrame:
    weather = catalog.codes_of("weather")
    pollutants = catalog.codes_of(family)
    return (
        readings.where(F.col("code").isin(*weather, *pollutants) & not_null(*key))
        .groupBy(*key)
        .agg(
            *[_mean_of(c) for c in weather + pollutants],
            F.bool_or(F.col("code").isin(*weather)).alias("_has_weather"),
            F.bool_or(F.col("code").isin(*pollutants)).alias("_has_family"),
        )
        .where("_has_weather AND _has_family")
        .drop("_has_weather", "_has_family")
    )


def joined_measure_columns(family: str) -> list[str]:
    return [f"{catalog.COLUMN_OF[c]}_avg" for c in catalog.codes_of("weather") + catalog.codes_of(family)]


def daily_joined(readings: DataFrame, family: str, years=None) -> DataFrame:
    """Daily weather joined with one pollutant family per site-day (without record ids).

    One row per source year, state, county, site text and GMT day having at
    least one weather row and one row of ``family``.  ``site_num`` becomes the
    integer of its text; ``GMT_year`` and ``GMT_month`` come from the day.
    ``years`` restricts the source years (default all).
    """
    if family == "weather":
        raise ValueError("pair weather with 'gases' or 'particulates'")
    if years is not None:
        readings = readings.where(F.col("source_year").isin(*sorted({int(y) for y in years})))
    means = _joined_means(readings, family, catalog.DAILY_KEY)
    return means.select(
        "source_year", "state_name", "county_name",
        F.col("site_num").try_cast("int").alias("site_num"),
        "date_GMT",
        *joined_measure_columns(family),
        F.year("date_GMT").alias("GMT_year"),
        F.month("date_GMT").alias("GMT_month"),
    )


def daily_joined_pair(readings: DataFrame, years=None) -> tuple[DataFrame, DataFrame]:
    """Both daily joined tables (gases, particulates) from one shared aggregation.

    One grouping over all eleven codes computes every daily mean and three
    presence flags; each table keeps the site-days where weather and its
    family are present.  Used together in one plan, the two tables share a
    single shuffle of R.
    """
    if years is not None:
        readings = readings.where(F.col("source_year").isin(*sorted({int(y) for y in years})))
    flags = {fam: F.bool_or(F.col("code").isin(*catalog.codes_of(fam))).alias(f"_has_{fam}")
             for fam in catalog.FAMILIES}
    shared = (
        readings.where(F.col("code").isin(*catalog.CODES) & not_null(*catalog.DAILY_KEY))
        .groupBy(*catalog.DAILY_KEY)
        .agg(*[_mean_of(c) for c in catalog.CODES], *flags.values())
    )
    out = []
    for family in ("gases", "particulates"):
        out.append(
            shared.where(F.col("_has_weather") & F.col(f"_has_{family}")).select(
                "source_year", "state_name", "county_name",
                F.col("site_num").try_cast("int").alias("site_num"),
                "date_GMT",
                *joined_measure_columns(family),
                F.year("date_GMT").alias("GMT_year"),
                F.month("date_GMT").alias("GMT_month"),
            )
        )
    return out[0], out[1]


def daily_by_coordinates(readings: DataFrame, family: str) -> DataFrame:
    """Daily weather and one family keyed by coordinates (without record ids).

    Source year and site number play no part: readings of one place and day
    from two files or two site numbers are pooled.
    """
    means = _joined_means(readings, family, catalog.COORDINATE_KEY)
    return means.select(
        *catalog.COORDINATE_KEY,
        *joined_measure_columns(family),
        F.year("date_GMT").alias("GMT_year"),
        F.month("date_GMT").alias("GMT_month"),
    )


def coordinate_table_keys(readings: DataFrame, families=("gases", "particulates")) -> DataFrame:
    """Keys of the rows that ``daily_by_coordinates`` gives for each family, named in ``table``, from one aggregation."""
    codes = [c for f in ("weather", *families) for c in catalog.codes_of(f)]
    present = {f: F.bool_or(F.col("code").isin(*catalog.codes_of(f))).alias(f"_has_{f}") for f in ("weather", *families)}
    days = (
        readings.where(F.col("code").isin(*codes) & not_null(*catalog.COORDINATE_KEY))
        .groupBy(*catalog.COORDINATE_KEY)
        .agg(*present.values())
        .where("_has_weather")
    )
    tables = F.array_compact(F.array(*[F.when(F.col(f"_has_{f}"), F.lit(f)) for f in families]))
    return days.select(F.explode(tables).alias("table"), *catalog.COORDINATE_KEY)


def county_daily_means(readings: DataFrame) -> DataFrame:
    """County value of each parameter per GMT day, averaging its sites equally.

    First a site-day mean over non-NULL values (source years pooled), then the
    unweighted mean of the non-NULL site-day means per county; ``sites`` counts
    them.  The site-day step collapses a county's rows map-side, so even a
    county holding a large share of the rows sends only one row per site-day
    to the county step.
    """
    site_day = (
        readings.where(not_null("state_name", "county_name", "site_num", "date_GMT"))
        .groupBy("code", "state_name", "county_name", "site_num", "date_GMT")
        .agg(F.avg("value").alias("site_mean"))
        .where(F.col("site_mean").isNotNull())
    )
    return site_day.groupBy("code", "state_name", "county_name", "date_GMT").agg(
        F.avg("site_mean").alias("county_mean"), F.count("site_mean").alias("sites")
    )

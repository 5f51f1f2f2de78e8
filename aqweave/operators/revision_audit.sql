-- Readings, re-issued readings and changed readings per code and source year (NULL counts as a value).
WITH g AS (
  SELECT code, source_year,
         count(DISTINCT date_of_last_change) + CAST(count(*) > count(date_of_last_change) AS INTEGER) AS _dates,
         count(DISTINCT sample_measurement) + CAST(count(*) > count(sample_measurement) AS INTEGER) AS _values
  FROM accepted
  GROUP BY code, source_year, state_code, county_code, site_num, parameter_code, poc, date_gmt, time_gmt
)
SELECT code, source_year, count(*) AS readings,
       count(*) FILTER (WHERE _dates > 1) AS reissued,
       count(*) FILTER (WHERE _values > 1) AS changed
FROM g GROUP BY code, source_year

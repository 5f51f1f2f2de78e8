-- Sites with more than one coordinate pair: each pair's first and last day, rows and order of first use.
WITH pairs AS (
  SELECT state_name, county_name, site_num, latitude, longitude,
         min(date_GMT) AS first_day, max(date_GMT) AS last_day, count(*) AS readings
  FROM r
  WHERE state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY ALL
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY state_name, county_name, site_num) AS _pairs FROM pairs
)
SELECT state_name, county_name, site_num, latitude, longitude, first_day, last_day, readings,
       CAST(row_number() OVER (PARTITION BY state_name, county_name, site_num
                               ORDER BY first_day ASC NULLS LAST, latitude, longitude) AS INTEGER) AS pair_order
FROM counted
WHERE _pairs > 1

-- Yearly summary per code and site over non-NULL values.
SELECT code, state_name, county_name, site_num, CAST(year(date_GMT) AS INTEGER) AS year,
       count(value) AS n, avg(value) AS mean, min(value) AS min_value, max(value) AS max_value,
       count(DISTINCT date_GMT) AS days, min(date_GMT) AS first_day, max(date_GMT) AS last_day
FROM r
WHERE state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL AND date_GMT IS NOT NULL
  AND value IS NOT NULL
GROUP BY code, state_name, county_name, site_num, year(date_GMT)

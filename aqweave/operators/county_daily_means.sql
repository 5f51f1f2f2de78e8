-- County daily value per code: the unweighted mean of its sites' non-NULL daily means.
WITH site_day AS (
  SELECT code, state_name, county_name, site_num, date_GMT, avg(value) AS site_mean
  FROM r
  WHERE state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL AND date_GMT IS NOT NULL
  GROUP BY ALL
)
SELECT code, state_name, county_name, date_GMT, avg(site_mean) AS county_mean, count(site_mean) AS sites
FROM site_day
WHERE site_mean IS NOT NULL
GROUP BY ALL

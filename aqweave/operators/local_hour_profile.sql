-- Daily cycle per code and site by local hour, working days apart from weekends, beside the site's overall mean.
WITH h AS (
  SELECT code, state_name, county_name, site_num, CASE WHEN dayofweek(TRY_CAST(date_local AS DATE)) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
         TRY_CAST(split_part(time_local, ':', 1) AS INTEGER) AS hour_local, CAST(sample_measurement AS DOUBLE) AS v
  FROM clean
  WHERE isfinite(TRY_CAST(sample_measurement AS DOUBLE)) AND state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL
    AND regexp_matches(date_local, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(date_local AS DATE) IS NOT NULL
), overall AS (
  SELECT code, state_name, county_name, site_num, avg(v) AS m FROM h WHERE hour_local BETWEEN 0 AND 23 GROUP BY ALL
)
SELECT h.code, h.state_name, h.county_name, h.site_num, day_type, hour_local, count(*) AS n, avg(v) AS mean_value,
       CASE WHEN any_value(o.m) <> 0 THEN avg(v) / any_value(o.m) END AS relative_level
FROM h JOIN overall o ON o.code = h.code AND o.state_name = h.state_name AND o.county_name = h.county_name AND o.site_num = h.site_num
WHERE hour_local BETWEEN 0 AND 23
GROUP BY h.code, h.state_name, h.county_name, h.site_num, day_type, hour_local

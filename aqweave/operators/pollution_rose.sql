-- Pollutant levels by wind sector, from every pair of a pollutant and a direction reading of one site and hour.
WITH directions AS (
  SELECT state_name, county_name, site_num,
         CASE WHEN regexp_matches(date_gmt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(date_gmt AS DATE) END AS d,
         TRY_CAST(split_part(time_gmt, ':', 1) AS INTEGER) AS h,
         TRY_CAST(sample_measurement AS DOUBLE) AS degrees
  FROM (SELECT DISTINCT * EXCLUDE (file_name) FROM accepted WHERE code = 'WIND' AND parameter_code = '61104')
)
SELECT r.code, r.state_name, r.county_name, r.site_num,
       CASE WHEN degrees < 22.5 OR degrees >= 337.5 THEN 'N' WHEN degrees < 67.5 THEN 'NE'
            WHEN degrees < 112.5 THEN 'E' WHEN degrees < 157.5 THEN 'SE' WHEN degrees < 202.5 THEN 'S'
            WHEN degrees < 247.5 THEN 'SW' WHEN degrees < 292.5 THEN 'W' ELSE 'NW' END AS sector,
       count(*) AS pairs, avg(r.value) AS mean_value, max(r.value) AS max_value
FROM r JOIN directions w ON r.state_name = w.state_name AND r.county_name = w.county_name
  AND r.site_num = w.site_num AND r.date_GMT = w.d AND r.time_GMT = w.h
WHERE r.value IS NOT NULL AND degrees BETWEEN 0 AND 360
  AND r.code IN ('42101', '42401', '42602', '44201', '81102', '88101', '88502')
GROUP BY ALL

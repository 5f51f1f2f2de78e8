-- Highest heat index of each site and day, from hourly means of temperature and relative humidity.
WITH h AS (
  SELECT state_name, county_name, site_num, date_GMT, time_GMT, avg(value) FILTER (WHERE code = 'TEMP') AS t, avg(value) FILTER (WHERE code = 'RH_DP') AS rh
  FROM r
  WHERE code IN ('TEMP', 'RH_DP') AND value IS NOT NULL AND state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL
    AND date_GMT IS NOT NULL AND time_GMT IS NOT NULL
  GROUP BY ALL
), felt AS (
  SELECT *, round(CASE
    WHEN (0.5 * (t + 61 + (t - 68) * 1.2 + rh * 0.094) + t) / 2 < 80 THEN (0.5 * (t + 61 + (t - 68) * 1.2 + rh * 0.094) + t) / 2
    ELSE -42.379 + 2.04901523 * t + 10.14333127 * rh - 0.22475541 * t * rh - 0.00683783 * t * t - 0.05481717 * rh * rh
         + 0.00122874 * t * t * rh + 0.00085282 * t * rh * rh - 0.00000199 * t * t * rh * rh
         - CASE WHEN rh < 13 AND t BETWEEN 80 AND 112 THEN (13 - rh) / 4 * sqrt((17 - abs(t - 95)) / 17) ELSE 0 END
         + CASE WHEN rh > 85 AND t BETWEEN 80 AND 87 THEN (rh - 85) / 10 * (87 - t) / 5 ELSE 0 END END, 9) AS hi
  FROM h WHERE t IS NOT NULL AND rh BETWEEN 0 AND 100
)
SELECT state_name, county_name, site_num, date_GMT, count(*) AS hours, max(hi) AS max_heat_index, (list(time_GMT ORDER BY hi DESC, time_GMT))[1] AS hottest_hour
FROM felt GROUP BY state_name, county_name, site_num, date_GMT

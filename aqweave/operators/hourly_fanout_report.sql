-- Hourly keys where one code has several readings.
SELECT source_year, state_name, county_name, latitude, longitude, date_GMT, time_GMT, code,
       count(*) AS readings, count(DISTINCT value) AS distinct_values
FROM r
WHERE source_year IS NOT NULL AND state_name IS NOT NULL AND county_name IS NOT NULL AND latitude IS NOT NULL
  AND longitude IS NOT NULL AND date_GMT IS NOT NULL AND time_GMT IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

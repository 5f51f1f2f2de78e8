-- Rows of the coordinate-keyed daily weather-and-particulates table without record ids: left joins of
-- per-code means onto the places and days that have both a weather row and a particulates row.
WITH dm AS (
  SELECT code, state_name, county_name, latitude, longitude, date_GMT, avg(value) AS m FROM r WHERE state_name IS NOT NULL AND county_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND date_GMT IS NOT NULL GROUP BY ALL
),
keys AS (
  SELECT state_name, county_name, latitude, longitude, date_GMT FROM dm WHERE code IN ('PRESS', 'RH_DP', 'TEMP', 'WIND')
  INTERSECT
  SELECT state_name, county_name, latitude, longitude, date_GMT FROM dm WHERE code IN ('81102', '88101', '88502')
)
SELECT k.state_name, k.county_name, k.latitude, k.longitude, k.date_GMT,
       m0.m AS pressure_avg,
       m1.m AS relative_humidity_avg,
       m2.m AS temperature_avg,
       m3.m AS winds_avg,
       m4.m AS PM10_mass_avg,
       m5.m AS PM2point5_FRM_avg,
       m6.m AS PM2point5_nonFRM_avg,
       CAST(year(k.date_GMT) AS INTEGER) AS GMT_year, CAST(month(k.date_GMT) AS INTEGER) AS GMT_month
FROM keys k
LEFT JOIN dm m0 ON m0.code = 'PRESS' AND m0.state_name = k.state_name AND m0.county_name = k.county_name AND m0.latitude = k.latitude AND m0.longitude = k.longitude AND m0.date_GMT = k.date_GMT
LEFT JOIN dm m1 ON m1.code = 'RH_DP' AND m1.state_name = k.state_name AND m1.county_name = k.county_name AND m1.latitude = k.latitude AND m1.longitude = k.longitude AND m1.date_GMT = k.date_GMT
LEFT JOIN dm m2 ON m2.code = 'TEMP' AND m2.state_name = k.state_name AND m2.county_name = k.county_name AND m2.latitude = k.latitude AND m2.longitude = k.longitude AND m2.date_GMT = k.date_GMT
LEFT JOIN dm m3 ON m3.code = 'WIND' AND m3.state_name = k.state_name AND m3.county_name = k.county_name AND m3.latitude = k.latitude AND m3.longitude = k.longitude AND m3.date_GMT = k.date_GMT
LEFT JOIN dm m4 ON m4.code = '81102' AND m4.state_name = k.state_name AND m4.county_name = k.county_name AND m4.latitude = k.latitude AND m4.longitude = k.longitude AND m4.date_GMT = k.date_GMT
LEFT JOIN dm m5 ON m5.code = '88101' AND m5.state_name = k.state_name AND m5.county_name = k.county_name AND m5.latitude = k.latitude AND m5.longitude = k.longitude AND m5.date_GMT = k.date_GMT
LEFT JOIN dm m6 ON m6.code = '88502' AND m6.state_name = k.state_name AND m6.county_name = k.county_name AND m6.latitude = k.latitude AND m6.longitude = k.longitude AND m6.date_GMT = k.date_GMT

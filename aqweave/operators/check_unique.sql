-- Repeats of (latitude, longitude, date_GMT) in the coordinate-keyed daily tables.
WITH cg_m AS (
  SELECT code, state_name, county_name, latitude, longitude, date_GMT, avg(value) AS m FROM r WHERE state_name IS NOT NULL AND county_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND date_GMT IS NOT NULL GROUP BY ALL
),
cg_k AS (
  SELECT state_name, county_name, latitude, longitude, date_GMT FROM cg_m WHERE code IN ('PRESS', 'RH_DP', 'TEMP', 'WIND')
  INTERSECT
  SELECT state_name, county_name, latitude, longitude, date_GMT FROM cg_m WHERE code IN ('42101', '42401', '42602', '44201')
),
cg AS (
  SELECT k.state_name, k.county_name, k.latitude, k.longitude, k.date_GMT,
         m0.m AS pressure_avg,
         m1.m AS relative_humidity_avg,
         m2.m AS temperature_avg,
         m3.m AS winds_avg,
         m4.m AS CO_avg,
         m5.m AS SO2_avg,
         m6.m AS NO2_avg,
         m7.m AS ozone_avg,
         CAST(year(k.date_GMT) AS INTEGER) AS GMT_year, CAST(month(k.date_GMT) AS INTEGER) AS GMT_month
  FROM cg_k k
  LEFT JOIN cg_m m0 ON m0.code = 'PRESS' AND m0.state_name = k.state_name AND m0.county_name = k.county_name AND m0.latitude = k.latitude AND m0.longitude = k.longitude AND m0.date_GMT = k.date_GMT
  LEFT JOIN cg_m m1 ON m1.code = 'RH_DP' AND m1.state_name = k.state_name AND m1.county_name = k.county_name AND m1.latitude = k.latitude AND m1.longitude = k.longitude AND m1.date_GMT = k.date_GMT
  LEFT JOIN cg_m m2 ON m2.code = 'TEMP' AND m2.state_name = k.state_name AND m2.county_name = k.county_name AND m2.latitude = k.latitude AND m2.longitude = k.longitude AND m2.date_GMT = k.date_GMT
  LEFT JOIN cg_m m3 ON m3.code = 'WIND' AND m3.state_name = k.state_name AND m3.county_name = k.county_name AND m3.latitude = k.latitude AND m3.longitude = k.longitude AND m3.date_GMT = k.date_GMT
  LEFT JOIN cg_m m4 ON m4.code = '42101' AND m4.state_name = k.state_name AND m4.county_name = k.county_name AND m4.latitude = k.latitude AND m4.longitude = k.longitude AND m4.date_GMT = k.date_GMT
  LEFT JOIN cg_m m5 ON m5.code = '42401' AND m5.state_name = k.state_name AND m5.county_name = k.county_name AND m5.latitude = k.latitude AND m5.longitude = k.longitude AND m5.date_GMT = k.date_GMT
  LEFT JOIN cg_m m6 ON m6.code = '42602' AND m6.state_name = k.state_name AND m6.county_name = k.county_name AND m6.latitude = k.latitude AND m6.longitude = k.longitude AND m6.date_GMT = k.date_GMT
  LEFT JOIN cg_m m7 ON m7.code = '44201' AND m7.state_name = k.state_name AND m7.county_name = k.county_name AND m7.latitude = k.latitude AND m7.longitude = k.longitude AND m7.date_GMT = k.date_GMT
),
cp_m AS (
  SELECT code, state_name, county_name, latitude, longitude, date_GMT, avg(value) AS m FROM r WHERE state_name IS NOT NULL AND county_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND date_GMT IS NOT NULL GROUP BY ALL
),
cp_k AS (
  SELECT state_name, county_name, latitude, longitude, date_GMT FROM cp_m WHERE code IN ('PRESS', 'RH_DP', 'TEMP', 'WIND')
  INTERSECT
  SELECT state_name, county_name, latitude, longitude, date_GMT FROM cp_m WHERE code IN ('81102', '88101', '88502')
),
cp AS (
  SELECT k.state_name, k.county_name, k.latitude, k.longitude, k.date_GMT,
         m0.m AS pressure_avg,
         m1.m AS relative_humidity_avg,
         m2.m AS temperature_avg,
         m3.m AS winds_avg,
         m4.m AS PM10_mass_avg,
         m5.m AS PM2point5_FRM_avg,
         m6.m AS PM2point5_nonFRM_avg,
         CAST(year(k.date_GMT) AS INTEGER) AS GMT_year, CAST(month(k.date_GMT) AS INTEGER) AS GMT_month
  FROM cp_k k
  LEFT JOIN cp_m m0 ON m0.code = 'PRESS' AND m0.state_name = k.state_name AND m0.county_name = k.county_name AND m0.latitude = k.latitude AND m0.longitude = k.longitude AND m0.date_GMT = k.date_GMT
  LEFT JOIN cp_m m1 ON m1.code = 'RH_DP' AND m1.state_name = k.state_name AND m1.county_name = k.county_name AND m1.latitude = k.latitude AND m1.longitude = k.longitude AND m1.date_GMT = k.date_GMT
  LEFT JOIN cp_m m2 ON m2.code = 'TEMP' AND m2.state_name = k.state_name AND m2.county_name = k.county_name AND m2.latitude = k.latitude AND m2.longitude = k.longitude AND m2.date_GMT = k.date_GMT
  LEFT JOIN cp_m m3 ON m3.code = 'WIND' AND m3.state_name = k.state_name AND m3.county_name = k.county_name AND m3.latitude = k.latitude AND m3.longitude = k.longitude AND m3.date_GMT = k.date_GMT
  LEFT JOIN cp_m m4 ON m4.code = '81102' AND m4.state_name = k.state_name AND m4.county_name = k.county_name AND m4.latitude = k.latitude AND m4.longitude = k.longitude AND m4.date_GMT = k.date_GMT
  LEFT JOIN cp_m m5 ON m5.code = '88101' AND m5.state_name = k.state_name AND m5.county_name = k.county_name AND m5.latitude = k.latitude AND m5.longitude = k.longitude AND m5.date_GMT = k.date_GMT
  LEFT JOIN cp_m m6 ON m6.code = '88502' AND m6.state_name = k.state_name AND m6.county_name = k.county_name AND m6.latitude = k.latitude AND m6.longitude = k.longitude AND m6.date_GMT = k.date_GMT
)
SELECT 'gases' AS "table", latitude, longitude, date_GMT, count(*) AS rows,
       count(DISTINCT (state_name, county_name)) AS counties
FROM cg GROUP BY latitude, longitude, date_GMT HAVING count(*) > 1
UNION ALL
SELECT 'particulates' AS "table", latitude, longitude, date_GMT, count(*) AS rows,
       count(DISTINCT (state_name, county_name)) AS counties
FROM cp GROUP BY latitude, longitude, date_GMT HAVING count(*) > 1

-- Pearson correlation of each pollutant with each weather mean per site over daily rows.
WITH dg_m AS (
  SELECT code, source_year, state_name, county_name, site_num, date_GMT, avg(value) AS m FROM r WHERE source_year IS NOT NULL AND state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL AND date_GMT IS NOT NULL GROUP BY ALL
),
dg_k AS (
  SELECT source_year, state_name, county_name, site_num, date_GMT FROM dg_m WHERE code IN ('PRESS', 'RH_DP', 'TEMP', 'WIND')
  INTERSECT
  SELECT source_year, state_name, county_name, site_num, date_GMT FROM dg_m WHERE code IN ('42101', '42401', '42602', '44201')
),
dg AS (
  SELECT k.source_year, k.state_name, k.county_name, TRY_CAST(k.site_num AS INTEGER) AS site_num, k.date_GMT,
         m0.m AS pressure_avg,
         m1.m AS relative_humidity_avg,
         m2.m AS temperature_avg,
         m3.m AS winds_avg,
         m4.m AS CO_avg,
         m5.m AS SO2_avg,
         m6.m AS NO2_avg,
         m7.m AS ozone_avg,
         CAST(year(k.date_GMT) AS INTEGER) AS GMT_year, CAST(month(k.date_GMT) AS INTEGER) AS GMT_month
  FROM dg_k k
  LEFT JOIN dg_m m0 ON m0.code = 'PRESS' AND m0.source_year = k.source_year AND m0.state_name = k.state_name AND m0.county_name = k.county_name AND m0.site_num = k.site_num AND m0.date_GMT = k.date_GMT
  LEFT JOIN dg_m m1 ON m1.code = 'RH_DP' AND m1.source_year = k.source_year AND m1.state_name = k.state_name AND m1.county_name = k.county_name AND m1.site_num = k.site_num AND m1.date_GMT = k.date_GMT
  LEFT JOIN dg_m m2 ON m2.code = 'TEMP' AND m2.source_year = k.source_year AND m2.state_name = k.state_name AND m2.county_name = k.county_name AND m2.site_num = k.site_num AND m2.date_GMT = k.date_GMT
  LEFT JOIN dg_m m3 ON m3.code = 'WIND' AND m3.source_year = k.source_year AND m3.state_name = k.state_name AND m3.county_name = k.county_name AND m3.site_num = k.site_num AND m3.date_GMT = k.date_GMT
  LEFT JOIN dg_m m4 ON m4.code = '42101' AND m4.source_year = k.source_year AND m4.state_name = k.state_name AND m4.county_name = k.county_name AND m4.site_num = k.site_num AND m4.date_GMT = k.date_GMT
  LEFT JOIN dg_m m5 ON m5.code = '42401' AND m5.source_year = k.source_year AND m5.state_name = k.state_name AND m5.county_name = k.county_name AND m5.site_num = k.site_num AND m5.date_GMT = k.date_GMT
  LEFT JOIN dg_m m6 ON m6.code = '42602' AND m6.source_year = k.source_year AND m6.state_name = k.state_name AND m6.county_name = k.county_name AND m6.site_num = k.site_num AND m6.date_GMT = k.date_GMT
  LEFT JOIN dg_m m7 ON m7.code = '44201' AND m7.source_year = k.source_year AND m7.state_name = k.state_name AND m7.county_name = k.county_name AND m7.site_num = k.site_num AND m7.date_GMT = k.date_GMT
),
dp_m AS (
  SELECT code, source_year, state_name, county_name, site_num, date_GMT, avg(value) AS m FROM r WHERE source_year IS NOT NULL AND state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL AND date_GMT IS NOT NULL GROUP BY ALL
),
dp_k AS (
  SELECT source_year, state_name, county_name, site_num, date_GMT FROM dp_m WHERE code IN ('PRESS', 'RH_DP', 'TEMP', 'WIND')
  INTERSECT
  SELECT source_year, state_name, county_name, site_num, date_GMT FROM dp_m WHERE code IN ('81102', '88101', '88502')
),
dp AS (
  SELECT k.source_year, k.state_name, k.county_name, TRY_CAST(k.site_num AS INTEGER) AS site_num, k.date_GMT,
         m0.m AS pressure_avg,
         m1.m AS relative_humidity_avg,
         m2.m AS temperature_avg,
         m3.m AS winds_avg,
         m4.m AS PM10_mass_avg,
         m5.m AS PM2point5_FRM_avg,
         m6.m AS PM2point5_nonFRM_avg,
         CAST(year(k.date_GMT) AS INTEGER) AS GMT_year, CAST(month(k.date_GMT) AS INTEGER) AS GMT_month
  FROM dp_k k
  LEFT JOIN dp_m m0 ON m0.code = 'PRESS' AND m0.source_year = k.source_year AND m0.state_name = k.state_name AND m0.county_name = k.county_name AND m0.site_num = k.site_num AND m0.date_GMT = k.date_GMT
  LEFT JOIN dp_m m1 ON m1.code = 'RH_DP' AND m1.source_year = k.source_year AND m1.state_name = k.state_name AND m1.county_name = k.county_name AND m1.site_num = k.site_num AND m1.date_GMT = k.date_GMT
  LEFT JOIN dp_m m2 ON m2.code = 'TEMP' AND m2.source_year = k.source_year AND m2.state_name = k.state_name AND m2.county_name = k.county_name AND m2.site_num = k.site_num AND m2.date_GMT = k.date_GMT
  LEFT JOIN dp_m m3 ON m3.code = 'WIND' AND m3.source_year = k.source_year AND m3.state_name = k.state_name AND m3.county_name = k.county_name AND m3.site_num = k.site_num AND m3.date_GMT = k.date_GMT
  LEFT JOIN dp_m m4 ON m4.code = '81102' AND m4.source_year = k.source_year AND m4.state_name = k.state_name AND m4.county_name = k.county_name AND m4.site_num = k.site_num AND m4.date_GMT = k.date_GMT
  LEFT JOIN dp_m m5 ON m5.code = '88101' AND m5.source_year = k.source_year AND m5.state_name = k.state_name AND m5.county_name = k.county_name AND m5.site_num = k.site_num AND m5.date_GMT = k.date_GMT
  LEFT JOIN dp_m m6 ON m6.code = '88502' AND m6.source_year = k.source_year AND m6.state_name = k.state_name AND m6.county_name = k.county_name AND m6.site_num = k.site_num AND m6.date_GMT = k.date_GMT
),
allpairs AS (
  SELECT state_name, county_name, site_num, 'CO_avg' AS pollutant, 'pressure_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(CO_avg) < max(CO_avg) AND min(pressure_avg) < max(pressure_avg) THEN corr(CO_avg, pressure_avg) END AS r
  FROM dg WHERE CO_avg IS NOT NULL AND pressure_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'CO_avg' AS pollutant, 'relative_humidity_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(CO_avg) < max(CO_avg) AND min(relative_humidity_avg) < max(relative_humidity_avg) THEN corr(CO_avg, relative_humidity_avg) END AS r
  FROM dg WHERE CO_avg IS NOT NULL AND relative_humidity_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'CO_avg' AS pollutant, 'temperature_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(CO_avg) < max(CO_avg) AND min(temperature_avg) < max(temperature_avg) THEN corr(CO_avg, temperature_avg) END AS r
  FROM dg WHERE CO_avg IS NOT NULL AND temperature_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'CO_avg' AS pollutant, 'winds_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(CO_avg) < max(CO_avg) AND min(winds_avg) < max(winds_avg) THEN corr(CO_avg, winds_avg) END AS r
  FROM dg WHERE CO_avg IS NOT NULL AND winds_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'SO2_avg' AS pollutant, 'pressure_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(SO2_avg) < max(SO2_avg) AND min(pressure_avg) < max(pressure_avg) THEN corr(SO2_avg, pressure_avg) END AS r
  FROM dg WHERE SO2_avg IS NOT NULL AND pressure_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'SO2_avg' AS pollutant, 'relative_humidity_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(SO2_avg) < max(SO2_avg) AND min(relative_humidity_avg) < max(relative_humidity_avg) THEN corr(SO2_avg, relative_humidity_avg) END AS r
  FROM dg WHERE SO2_avg IS NOT NULL AND relative_humidity_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'SO2_avg' AS pollutant, 'temperature_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(SO2_avg) < max(SO2_avg) AND min(temperature_avg) < max(temperature_avg) THEN corr(SO2_avg, temperature_avg) END AS r
  FROM dg WHERE SO2_avg IS NOT NULL AND temperature_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'SO2_avg' AS pollutant, 'winds_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(SO2_avg) < max(SO2_avg) AND min(winds_avg) < max(winds_avg) THEN corr(SO2_avg, winds_avg) END AS r
  FROM dg WHERE SO2_avg IS NOT NULL AND winds_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'NO2_avg' AS pollutant, 'pressure_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(NO2_avg) < max(NO2_avg) AND min(pressure_avg) < max(pressure_avg) THEN corr(NO2_avg, pressure_avg) END AS r
  FROM dg WHERE NO2_avg IS NOT NULL AND pressure_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'NO2_avg' AS pollutant, 'relative_humidity_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(NO2_avg) < max(NO2_avg) AND min(relative_humidity_avg) < max(relative_humidity_avg) THEN corr(NO2_avg, relative_humidity_avg) END AS r
  FROM dg WHERE NO2_avg IS NOT NULL AND relative_humidity_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'NO2_avg' AS pollutant, 'temperature_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(NO2_avg) < max(NO2_avg) AND min(temperature_avg) < max(temperature_avg) THEN corr(NO2_avg, temperature_avg) END AS r
  FROM dg WHERE NO2_avg IS NOT NULL AND temperature_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'NO2_avg' AS pollutant, 'winds_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(NO2_avg) < max(NO2_avg) AND min(winds_avg) < max(winds_avg) THEN corr(NO2_avg, winds_avg) END AS r
  FROM dg WHERE NO2_avg IS NOT NULL AND winds_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'ozone_avg' AS pollutant, 'pressure_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(ozone_avg) < max(ozone_avg) AND min(pressure_avg) < max(pressure_avg) THEN corr(ozone_avg, pressure_avg) END AS r
  FROM dg WHERE ozone_avg IS NOT NULL AND pressure_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'ozone_avg' AS pollutant, 'relative_humidity_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(ozone_avg) < max(ozone_avg) AND min(relative_humidity_avg) < max(relative_humidity_avg) THEN corr(ozone_avg, relative_humidity_avg) END AS r
  FROM dg WHERE ozone_avg IS NOT NULL AND relative_humidity_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'ozone_avg' AS pollutant, 'temperature_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(ozone_avg) < max(ozone_avg) AND min(temperature_avg) < max(temperature_avg) THEN corr(ozone_avg, temperature_avg) END AS r
  FROM dg WHERE ozone_avg IS NOT NULL AND temperature_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'ozone_avg' AS pollutant, 'winds_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(ozone_avg) < max(ozone_avg) AND min(winds_avg) < max(winds_avg) THEN corr(ozone_avg, winds_avg) END AS r
  FROM dg WHERE ozone_avg IS NOT NULL AND winds_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'PM10_mass_avg' AS pollutant, 'pressure_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(PM10_mass_avg) < max(PM10_mass_avg) AND min(pressure_avg) < max(pressure_avg) THEN corr(PM10_mass_avg, pressure_avg) END AS r
  FROM dp WHERE PM10_mass_avg IS NOT NULL AND pressure_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'PM10_mass_avg' AS pollutant, 'relative_humidity_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(PM10_mass_avg) < max(PM10_mass_avg) AND min(relative_humidity_avg) < max(relative_humidity_avg) THEN corr(PM10_mass_avg, relative_humidity_avg) END AS r
  FROM dp WHERE PM10_mass_avg IS NOT NULL AND relative_humidity_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'PM10_mass_avg' AS pollutant, 'temperature_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(PM10_mass_avg) < max(PM10_mass_avg) AND min(temperature_avg) < max(temperature_avg) THEN corr(PM10_mass_avg, temperature_avg) END AS r
  FROM dp WHERE PM10_mass_avg IS NOT NULL AND temperature_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'PM10_mass_avg' AS pollutant, 'winds_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(PM10_mass_avg) < max(PM10_mass_avg) AND min(winds_avg) < max(winds_avg) THEN corr(PM10_mass_avg, winds_avg) END AS r
  FROM dp WHERE PM10_mass_avg IS NOT NULL AND winds_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'PM2point5_FRM_avg' AS pollutant, 'pressure_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(PM2point5_FRM_avg) < max(PM2point5_FRM_avg) AND min(pressure_avg) < max(pressure_avg) THEN corr(PM2point5_FRM_avg, pressure_avg) END AS r
  FROM dp WHERE PM2point5_FRM_avg IS NOT NULL AND pressure_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'PM2point5_FRM_avg' AS pollutant, 'relative_humidity_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(PM2point5_FRM_avg) < max(PM2point5_FRM_avg) AND min(relative_humidity_avg) < max(relative_humidity_avg) THEN corr(PM2point5_FRM_avg, relative_humidity_avg) END AS r
  FROM dp WHERE PM2point5_FRM_avg IS NOT NULL AND relative_humidity_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'PM2point5_FRM_avg' AS pollutant, 'temperature_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(PM2point5_FRM_avg) < max(PM2point5_FRM_avg) AND min(temperature_avg) < max(temperature_avg) THEN corr(PM2point5_FRM_avg, temperature_avg) END AS r
  FROM dp WHERE PM2point5_FRM_avg IS NOT NULL AND temperature_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'PM2point5_FRM_avg' AS pollutant, 'winds_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(PM2point5_FRM_avg) < max(PM2point5_FRM_avg) AND min(winds_avg) < max(winds_avg) THEN corr(PM2point5_FRM_avg, winds_avg) END AS r
  FROM dp WHERE PM2point5_FRM_avg IS NOT NULL AND winds_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'PM2point5_nonFRM_avg' AS pollutant, 'pressure_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(PM2point5_nonFRM_avg) < max(PM2point5_nonFRM_avg) AND min(pressure_avg) < max(pressure_avg) THEN corr(PM2point5_nonFRM_avg, pressure_avg) END AS r
  FROM dp WHERE PM2point5_nonFRM_avg IS NOT NULL AND pressure_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'PM2point5_nonFRM_avg' AS pollutant, 'relative_humidity_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(PM2point5_nonFRM_avg) < max(PM2point5_nonFRM_avg) AND min(relative_humidity_avg) < max(relative_humidity_avg) THEN corr(PM2point5_nonFRM_avg, relative_humidity_avg) END AS r
  FROM dp WHERE PM2point5_nonFRM_avg IS NOT NULL AND relative_humidity_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'PM2point5_nonFRM_avg' AS pollutant, 'temperature_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(PM2point5_nonFRM_avg) < max(PM2point5_nonFRM_avg) AND min(temperature_avg) < max(temperature_avg) THEN corr(PM2point5_nonFRM_avg, temperature_avg) END AS r
  FROM dp WHERE PM2point5_nonFRM_avg IS NOT NULL AND temperature_avg IS NOT NULL GROUP BY state_name, county_name, site_num
  UNION ALL
  SELECT state_name, county_name, site_num, 'PM2point5_nonFRM_avg' AS pollutant, 'winds_avg' AS weather,
         count(*) AS n, CASE WHEN count(*) >= 3 AND min(PM2point5_nonFRM_avg) < max(PM2point5_nonFRM_avg) AND min(winds_avg) < max(winds_avg) THEN corr(PM2point5_nonFRM_avg, winds_avg) END AS r
  FROM dp WHERE PM2point5_nonFRM_avg IS NOT NULL AND winds_avg IS NOT NULL GROUP BY state_name, county_name, site_num
)
SELECT * FROM allpairs

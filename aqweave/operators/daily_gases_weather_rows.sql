-- Rows of the daily weather-and-gases table without record ids, as left joins of per-code daily
-- means onto the site-days that have both a weather row and a gases row.
WITH dm AS (
  SELECT code, source_year, state_name, county_name, site_num, date_GMT, avg(value) AS m FROM r WHERE source_year IS NOT NULL AND state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL AND date_GMT IS NOT NULL GROUP BY ALL
),
keys AS (
  SELECT source_year, state_name, county_name, site_num, date_GMT FROM dm WHERE code IN ('PRESS', 'RH_DP', 'TEMP', 'WIND')
  INTERSECT
  SELECT source_year, state_name, county_name, site_num, date_GMT FROM dm WHERE code IN ('42101', '42401', '42602', '44201')
)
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
FROM keys k
LEFT JOIN dm m0 ON m0.code = 'PRESS' AND m0.source_year = k.source_year AND m0.state_name = k.state_name AND m0.county_name = k.county_name AND m0.site_num = k.site_num AND m0.date_GMT = k.date_GMT
LEFT JOIN dm m1 ON m1.code = 'RH_DP' AND m1.source_year = k.source_year AND m1.state_name = k.state_name AND m1.county_name = k.county_name AND m1.site_num = k.site_num AND m1.date_GMT = k.date_GMT
LEFT JOIN dm m2 ON m2.code = 'TEMP' AND m2.source_year = k.source_year AND m2.state_name = k.state_name AND m2.county_name = k.county_name AND m2.site_num = k.site_num AND m2.date_GMT = k.date_GMT
LEFT JOIN dm m3 ON m3.code = 'WIND' AND m3.source_year = k.source_year AND m3.state_name = k.state_name AND m3.county_name = k.county_name AND m3.site_num = k.site_num AND m3.date_GMT = k.date_GMT
LEFT JOIN dm m4 ON m4.code = '42101' AND m4.source_year = k.source_year AND m4.state_name = k.state_name AND m4.county_name = k.county_name AND m4.site_num = k.site_num AND m4.date_GMT = k.date_GMT
LEFT JOIN dm m5 ON m5.code = '42401' AND m5.source_year = k.source_year AND m5.state_name = k.state_name AND m5.county_name = k.county_name AND m5.site_num = k.site_num AND m5.date_GMT = k.date_GMT
LEFT JOIN dm m6 ON m6.code = '42602' AND m6.source_year = k.source_year AND m6.state_name = k.state_name AND m6.county_name = k.county_name AND m6.site_num = k.site_num AND m6.date_GMT = k.date_GMT
LEFT JOIN dm m7 ON m7.code = '44201' AND m7.source_year = k.source_year AND m7.state_name = k.state_name AND m7.county_name = k.county_name AND m7.site_num = k.site_num AND m7.date_GMT = k.date_GMT

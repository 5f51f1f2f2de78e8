-- Daily gases means per site-day side by side, built as left joins of per-code means onto the key set.
WITH dm AS (
  SELECT code, source_year, state_name, county_name, site_num, date_GMT, avg(value) AS m FROM r WHERE state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL AND date_GMT IS NOT NULL GROUP BY ALL
), keys AS (
  SELECT DISTINCT source_year, state_name, county_name, site_num, date_GMT FROM dm WHERE code IN ('42101', '42401', '42602', '44201')
)
SELECT k.source_year, k.state_name, k.county_name, k.site_num, k.date_GMT,
       d0.m AS CO_avg,
       d1.m AS SO2_avg,
       d2.m AS NO2_avg,
       d3.m AS ozone_avg
FROM keys k
LEFT JOIN dm d0 ON d0.code = '42101' AND d0.source_year = k.source_year AND d0.state_name = k.state_name AND d0.county_name = k.county_name AND d0.site_num = k.site_num AND d0.date_GMT = k.date_GMT
LEFT JOIN dm d1 ON d1.code = '42401' AND d1.source_year = k.source_year AND d1.state_name = k.state_name AND d1.county_name = k.county_name AND d1.site_num = k.site_num AND d1.date_GMT = k.date_GMT
LEFT JOIN dm d2 ON d2.code = '42602' AND d2.source_year = k.source_year AND d2.state_name = k.state_name AND d2.county_name = k.county_name AND d2.site_num = k.site_num AND d2.date_GMT = k.date_GMT
LEFT JOIN dm d3 ON d3.code = '44201' AND d3.source_year = k.source_year AND d3.state_name = k.state_name AND d3.county_name = k.county_name AND d3.site_num = k.site_num AND d3.date_GMT = k.date_GMT

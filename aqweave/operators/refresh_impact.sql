-- Daily means that differ with and without the objects modified since August 2019.
WITH rows_of AS (
  SELECT a.* EXCLUDE (file_name), coalesce(l.last_modified >= TIMESTAMPTZ '2019-08-01 00:00:00+00', false) AS late
  FROM accepted a LEFT JOIN file_listing l ON l.object_key = a.file_name
  WHERE (code <> 'RH_DP' OR regexp_replace(parameter_name, '^\s+|\s+$', '', 'g') = 'Relative Humidity')
    AND (code <> 'WIND' OR parameter_code = '61103')
), both_sides AS (
  SELECT 'new' AS side, * FROM (SELECT DISTINCT * EXCLUDE (late) FROM rows_of)
  UNION ALL
  SELECT 'old' AS side, * FROM (SELECT DISTINCT * EXCLUDE (late) FROM rows_of WHERE NOT late)
), means AS (
  SELECT side, code, source_year, state_name, county_name, site_num,
         CASE WHEN regexp_matches(date_gmt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(date_gmt AS DATE) END AS d,
         avg(CASE WHEN isfinite(TRY_CAST(sample_measurement AS DOUBLE)) THEN TRY_CAST(sample_measurement AS DOUBLE) END) AS m,
         count(CASE WHEN isfinite(TRY_CAST(sample_measurement AS DOUBLE)) THEN 1 END) AS n
  FROM both_sides
  WHERE state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL
  GROUP BY ALL
)
SELECT a.code, a.source_year, a.state_name, a.county_name, a.site_num, a.d AS date_GMT,
       CASE WHEN b.side IS NULL THEN 'added' ELSE 'changed' END AS change,
       b.m AS old_mean, a.m AS new_mean, b.n AS old_n, a.n AS new_n
FROM means a
LEFT JOIN means b ON b.side = 'old' AND a.code = b.code AND a.source_year = b.source_year AND a.state_name = b.state_name
  AND a.county_name = b.county_name AND a.site_num = b.site_num AND a.d = b.d
WHERE a.side = 'new' AND a.d IS NOT NULL
  AND (b.side IS NULL OR a.n <> b.n OR (a.m IS NULL) <> (b.m IS NULL) OR abs(a.m - b.m) > 1e-9)

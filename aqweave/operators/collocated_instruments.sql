-- Bias and scatter between instruments of one code and site, over hourly means of the latest revisions.
WITH typed AS (
  SELECT *, CASE WHEN regexp_matches(date_of_last_change, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN TRY_CAST(date_of_last_change AS DATE) END AS _changed
  FROM accepted
), latest AS (
  SELECT *, max(_changed) OVER (PARTITION BY code, source_year, state_code, county_code, site_num,
                                             parameter_code, poc, date_gmt, time_gmt) AS _latest
  FROM typed
), kept AS (
  SELECT DISTINCT * EXCLUDE (file_name, _changed, _latest) FROM latest
  WHERE (_latest IS NULL OR _changed = _latest)
    AND (code <> 'RH_DP' OR regexp_replace(parameter_name, '^\s+|\s+$', '', 'g') = 'Relative Humidity')
    AND (code <> 'WIND' OR parameter_code = '61103')
), hourly AS (
  SELECT code, state_name, county_name, site_num, poc, TRY_CAST(date_gmt AS DATE) AS day, TRY_CAST(split_part(time_gmt, ':', 1) AS INTEGER) AS hour,
         avg(CAST(sample_measurement AS DOUBLE)) AS v
  FROM kept
  WHERE isfinite(TRY_CAST(sample_measurement AS DOUBLE)) AND state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL AND poc IS NOT NULL
    AND regexp_matches(date_gmt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(date_gmt AS DATE) IS NOT NULL AND TRY_CAST(split_part(time_gmt, ':', 1) AS INTEGER) IS NOT NULL
  GROUP BY ALL
)
SELECT a.code, a.state_name, a.county_name, a.site_num, a.poc AS poc_a, b.poc AS poc_b, count(*) AS hours, avg(a.v) AS mean_a, avg(b.v) AS mean_b,
       round(avg(b.v - a.v), 9) AS bias, round(sqrt(avg((b.v - a.v) * (b.v - a.v))), 9) AS rmsd
FROM hourly a JOIN hourly b ON b.code = a.code AND b.state_name = a.state_name AND b.county_name = a.county_name AND b.site_num = a.site_num
                           AND b.day = a.day AND b.hour = a.hour AND b.poc > a.poc
GROUP BY ALL

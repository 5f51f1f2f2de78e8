-- Daily means that hold qualified readings, with and without these.
SELECT code, state_name, county_name, site_num, TRY_CAST(date_gmt AS DATE) AS date_GMT, list_sort(list(DISTINCT qualifier) FILTER (WHERE qualifier IS NOT NULL)) AS qualifiers,
       count(qualifier) AS qualified, count(*) AS n_values, avg(CAST(sample_measurement AS DOUBLE)) AS mean_value,
       avg(CAST(sample_measurement AS DOUBLE)) FILTER (WHERE qualifier IS NULL) AS mean_without
FROM clean
WHERE isfinite(TRY_CAST(sample_measurement AS DOUBLE)) AND state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL
  AND regexp_matches(date_gmt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(date_gmt AS DATE) IS NOT NULL
GROUP BY ALL HAVING count(qualifier) > 0

-- Clean raw rows that cannot join the aligned tables, with their reasons in order.
WITH judged AS (
  SELECT code, source_year, state_name, county_name, site_num, date_gmt, time_gmt, sample_measurement,
         list_filter([
           CASE WHEN state_name IS NULL THEN 'null_state' END,
           CASE WHEN county_name IS NULL THEN 'null_county' END,
           CASE WHEN site_num IS NULL THEN 'null_site' END,
           CASE WHEN NOT coalesce(regexp_matches(date_gmt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                  AND TRY_CAST(date_gmt AS DATE) IS NOT NULL, false) THEN 'bad_date' END,
           CASE WHEN NOT coalesce(TRY_CAST(split_part(time_gmt, ':', 1) AS INTEGER) BETWEEN 0 AND 23, false)
                THEN 'bad_hour' END,
           CASE WHEN sample_measurement IS NOT NULL
                 AND NOT coalesce(isfinite(TRY_CAST(sample_measurement AS DOUBLE)), false) THEN 'bad_value' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM clean
)
SELECT * FROM judged WHERE len(reasons) > 0

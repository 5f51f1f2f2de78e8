-- Rows, distinct rows, repeats and rows copied in another object of the same code and year, per object.
WITH named_all AS (
  SELECT h.*,
         (starts_with(file_name, 'hourly') OR starts_with(file_name, 'Hourly')) AS _starts,
         string_split(split_part(file_name, '.', 1), '_') AS _tok
  FROM hourly_readings h
), files AS (
  SELECT DISTINCT file_name,
         coalesce(_starts AND (CASE WHEN _tok[2] = 'RH' THEN 'RH_DP' ELSE _tok[2] END) IN
                  ('PRESS', 'RH_DP', 'TEMP', 'WIND', '42101', '42401', '42602', '44201', '81102', '88101', '88502')
                  AND regexp_matches(CASE WHEN _tok[2] = 'RH' THEN _tok[4] ELSE _tok[3] END, '^\s*[+-]?[0-9]+\s*$')
                  AND TRY_CAST(trim(CASE WHEN _tok[2] = 'RH' THEN _tok[4] ELSE _tok[3] END) AS INTEGER) <> 0,
                  false) AS accepted,
         CASE WHEN _tok[2] = 'RH' THEN 'RH_DP' ELSE _tok[2] END AS _code,
         TRY_CAST(trim(CASE WHEN _tok[2] = 'RH' THEN _tok[4] ELSE _tok[3] END) AS INTEGER) AS _year
  FROM named_all
), per_file AS (
  SELECT file_name, count(*) AS rows_total FROM hourly_readings GROUP BY file_name
), distinct_rows AS (
  SELECT DISTINCT * FROM hourly_readings
), counted AS (
  SELECT file_name, count(*) AS rows_distinct FROM distinct_rows GROUP BY file_name
), shared AS (
  SELECT a.file_name, count(*) AS copies_elsewhere
  FROM distinct_rows a JOIN files fa ON fa.file_name = a.file_name AND fa.accepted
  WHERE EXISTS (
    SELECT 1 FROM distinct_rows b JOIN files fb ON fb.file_name = b.file_name AND fb.accepted
    WHERE b.file_name <> a.file_name AND fb._code = fa._code AND fb._year = fa._year
      AND b.state_code IS NOT DISTINCT FROM a.state_code AND b.county_code IS NOT DISTINCT FROM a.county_code
      AND b.site_num IS NOT DISTINCT FROM a.site_num AND b.parameter_code IS NOT DISTINCT FROM a.parameter_code
      AND b.poc IS NOT DISTINCT FROM a.poc AND b.latitude IS NOT DISTINCT FROM a.latitude
      AND b.longitude IS NOT DISTINCT FROM a.longitude AND b.datum IS NOT DISTINCT FROM a.datum
      AND b.parameter_name IS NOT DISTINCT FROM a.parameter_name AND b.date_local IS NOT DISTINCT FROM a.date_local
      AND b.time_local IS NOT DISTINCT FROM a.time_local AND b.date_gmt IS NOT DISTINCT FROM a.date_gmt
      AND b.time_gmt IS NOT DISTINCT FROM a.time_gmt AND b.sample_measurement IS NOT DISTINCT FROM a.sample_measurement
      AND b.units_of_measure IS NOT DISTINCT FROM a.units_of_measure AND b.mdl IS NOT DISTINCT FROM a.mdl
      AND b.uncertainty IS NOT DISTINCT FROM a.uncertainty AND b.qualifier IS NOT DISTINCT FROM a.qualifier
      AND b.method_type IS NOT DISTINCT FROM a.method_type AND b.method_code IS NOT DISTINCT FROM a.method_code
      AND b.method_name IS NOT DISTINCT FROM a.method_name AND b.state_name IS NOT DISTINCT FROM a.state_name
      AND b.county_name IS NOT DISTINCT FROM a.county_name
      AND b.date_of_last_change IS NOT DISTINCT FROM a.date_of_last_change
  )
  GROUP BY a.file_name
)
SELECT f.file_name, f.accepted,
       CASE WHEN f.accepted THEN f._code END AS code,
       CASE WHEN f.accepted THEN f._year END AS source_year,
       p.rows_total, c.rows_distinct, p.rows_total - c.rows_distinct AS repeats_within,
       coalesce(s.copies_elsewhere, 0) AS copies_elsewhere
FROM files f
JOIN per_file p USING (file_name)
JOIN counted c USING (file_name)
LEFT JOIN shared s USING (file_name)

-- Shared steps: the object-name rule, clean raw rows and the typed readings R.
named AS (
  SELECT h.*,
         CASE WHEN h._tok[2] = 'RH' THEN 'RH_DP' ELSE h._tok[2] END AS _code,
         CASE WHEN h._tok[2] = 'RH' THEN h._tok[4] ELSE h._tok[3] END AS _ytext
  FROM (
    SELECT *,
           (starts_with(file_name, 'hourly') OR starts_with(file_name, 'Hourly')) AS _starts,
           string_split(split_part(file_name, '.', 1), '_') AS _tok
    FROM hourly_readings
  ) h
),
accepted AS (
  SELECT * EXCLUDE (_tok, _starts, _code, _ytext, file_name),
         file_name,
         _code AS code,
         TRY_CAST(trim(_ytext) AS INTEGER) AS source_year
  FROM named
  WHERE _starts
    AND _code IN ('PRESS', 'RH_DP', 'TEMP', 'WIND', '42101', '42401', '42602', '44201',
                  '81102', '88101', '88502')
    AND regexp_matches(_ytext, '^\s*[+-]?[0-9]+\s*$')
    AND TRY_CAST(trim(_ytext) AS INTEGER) <> 0
),
clean AS (
  SELECT DISTINCT code, source_year, state_code, county_code, site_num, parameter_code, poc,
         latitude, longitude, datum, parameter_name, date_local, time_local, date_gmt, time_gmt,
         sample_measurement, units_of_measure, mdl, uncertainty, qualifier, method_type,
         method_code, method_name, state_name, county_name, date_of_last_change
  FROM accepted
  WHERE (code <> 'RH_DP' OR regexp_replace(parameter_name, '^\s+|\s+$', '', 'g') = 'Relative Humidity')
    AND (code <> 'WIND' OR parameter_code = '61103')
),
r AS (
  SELECT code, source_year, state_name, county_name, site_num,
         CASE WHEN isfinite(TRY_CAST(latitude AS DOUBLE)) THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
         CASE WHEN isfinite(TRY_CAST(longitude AS DOUBLE)) THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
         CASE WHEN regexp_matches(date_gmt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(date_gmt AS DATE) END AS date_GMT,
         TRY_CAST(split_part(time_gmt, ':', 1) AS INTEGER) AS time_GMT,
         CASE WHEN isfinite(TRY_CAST(sample_measurement AS DOUBLE)) THEN TRY_CAST(sample_measurement AS DOUBLE) END AS value,
         CASE WHEN isfinite(TRY_CAST(mdl AS DOUBLE)) THEN TRY_CAST(mdl AS DOUBLE) END AS mdl
  FROM clean
),

-- Each hourly reading in its latest revision, repeats across objects counted once.
WITH typed AS (
  SELECT *, CASE WHEN regexp_matches(date_of_last_change, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN TRY_CAST(date_of_last_change AS DATE) END AS _changed
  FROM accepted
), latest AS (
  SELECT *, max(_changed) OVER (PARTITION BY code, source_year, state_code, county_code, site_num,
                                             parameter_code, poc, date_gmt, time_gmt) AS _latest
  FROM typed
)
SELECT DISTINCT code, source_year, state_code, county_code, site_num, parameter_code, poc,
       latitude, longitude, datum, parameter_name, date_local, time_local, date_gmt, time_gmt,
       sample_measurement, units_of_measure, mdl, uncertainty, qualifier, method_type,
       method_code, method_name, state_name, county_name, date_of_last_change
FROM latest
WHERE _latest IS NULL OR _changed = _latest

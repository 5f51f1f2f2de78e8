-- Distinct key values of R breaking NOT NULL or length rules, with reasons in order.
WITH k AS (SELECT DISTINCT state_name, county_name, site_num, latitude, longitude, date_GMT, time_GMT FROM r),
judged AS (
  SELECT *, list_filter([
    CASE WHEN state_name IS NULL THEN 'null_state' END,
    CASE WHEN county_name IS NULL THEN 'null_county' END,
    CASE WHEN site_num IS NULL THEN 'null_site' END,
    CASE WHEN latitude IS NULL THEN 'null_latitude' END,
    CASE WHEN longitude IS NULL THEN 'null_longitude' END,
    CASE WHEN date_GMT IS NULL THEN 'null_date' END,
    CASE WHEN time_GMT IS NULL THEN 'null_hour' END,
    CASE WHEN length(state_name) > 20 THEN 'state_over_20' END,
    CASE WHEN length(county_name) > 20 THEN 'county_over_20' END,
    CASE WHEN length(county_name) > 40 THEN 'county_over_40' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM k
)
SELECT * FROM judged WHERE len(reasons) > 0

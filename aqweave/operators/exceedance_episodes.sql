-- Runs of consecutive warning days per limit and site.
WITH dm AS (
  SELECT code, state_name, county_name, site_num, date_GMT, avg(value) AS daily_mean
  FROM r
  WHERE state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL AND date_GMT IS NOT NULL
  GROUP BY ALL
), w AS (
  SELECT l.limit_id, dm.state_name, dm.county_name, dm.site_num, dm.date_GMT, dm.daily_mean
  FROM dm JOIN alert_limits l ON l.parameter_code = dm.code AND l.averaging = 'day'
  WHERE dm.daily_mean > l.limit_value
), marked AS (
  SELECT *, CASE WHEN lag(date_GMT) OVER s = date_GMT - INTERVAL 1 DAY THEN 0 ELSE 1 END AS _new
  FROM w WINDOW s AS (PARTITION BY limit_id, state_name, county_name, site_num ORDER BY date_GMT)
), runs AS (
  SELECT *, sum(_new) OVER (PARTITION BY limit_id, state_name, county_name, site_num ORDER BY date_GMT) AS _run
  FROM marked
)
SELECT limit_id, state_name, county_name, site_num, min(date_GMT) AS start_day, max(date_GMT) AS end_day,
       CAST(max(date_GMT) - min(date_GMT) + 1 AS INTEGER) AS days, max(daily_mean) AS peak_mean
FROM runs
GROUP BY limit_id, state_name, county_name, site_num, _run

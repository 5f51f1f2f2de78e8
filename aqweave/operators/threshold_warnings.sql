-- Site-days whose daily mean exceeds a daily limit of its code.
WITH dm AS (
  SELECT code, state_name, county_name, site_num, date_GMT, avg(value) AS daily_mean
  FROM r
  WHERE state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL AND date_GMT IS NOT NULL
  GROUP BY ALL
)
SELECT l.limit_id, l.level, l.limit_value, dm.code, dm.state_name, dm.county_name, dm.site_num,
       dm.date_GMT, dm.daily_mean
FROM dm JOIN alert_limits l ON l.parameter_code = dm.code AND l.averaging = 'day'
WHERE dm.daily_mean > l.limit_value

-- Hourly readings above an hourly limit of their code, one row per reading and limit.
SELECT l.limit_id, l.level, l.limit_value, r.code, r.state_name, r.county_name, r.site_num,
       r.latitude, r.longitude, r.date_GMT, r.time_GMT, r.value
FROM r JOIN alert_limits l ON l.parameter_code = r.code AND l.averaging = 'hour'
WHERE r.value IS NOT NULL AND r.date_GMT IS NOT NULL AND r.time_GMT IS NOT NULL AND r.value > l.limit_value

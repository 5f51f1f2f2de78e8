-- Share of a month's hours with a usable value per code and site.
SELECT code, state_name, county_name, site_num, CAST(date_trunc('month', date_GMT) AS DATE) AS month_start,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN (date_GMT, time_GMT) END) AS hours_reported,
       CAST(day(last_day(min(date_GMT))) * 24 AS INTEGER) AS hours_in_month,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN (date_GMT, time_GMT) END) / (day(last_day(min(date_GMT))) * 24) AS completeness
FROM r
WHERE state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL AND date_GMT IS NOT NULL
  AND time_GMT IS NOT NULL
GROUP BY code, state_name, county_name, site_num, date_trunc('month', date_GMT)

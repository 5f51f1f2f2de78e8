-- Exact distinct sites and site-hours per code and month.
SELECT code, CAST(date_trunc('month', date_GMT) AS DATE) AS month_start,
       count(DISTINCT (state_name, county_name, site_num)) AS sites,
       count(DISTINCT (state_name, county_name, site_num, date_GMT, time_GMT)) AS site_hours
FROM r
WHERE value IS NOT NULL AND state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL
  AND date_GMT IS NOT NULL AND time_GMT IS NOT NULL
GROUP BY code, date_trunc('month', date_GMT)

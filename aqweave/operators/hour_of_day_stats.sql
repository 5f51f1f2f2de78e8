-- Count, mean, min, max and sample standard deviation per code, site and time_GMT.
SELECT code, state_name, county_name, site_num, time_GMT AS time_GMT,
       count(value) AS n, avg(value) AS mean, min(value) AS min_value, max(value) AS max_value,
       stddev_samp(value) AS stddev
FROM r
WHERE state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL AND date_GMT IS NOT NULL AND time_GMT IS NOT NULL
GROUP BY ALL

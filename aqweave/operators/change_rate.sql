-- Day-over-day change of each code's daily mean per site, against the previous reported day.
WITH p AS (
  SELECT code, state_name, county_name, site_num, date_GMT AS period_start, avg(value) AS mean_value
  FROM r
  WHERE state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL AND date_GMT IS NOT NULL
    AND value IS NOT NULL
  GROUP BY ALL
), l AS (
  SELECT *, lag(period_start) OVER w AS prev_period_start, lag(mean_value) OVER w AS prev_mean
  FROM p WINDOW w AS (PARTITION BY code, state_name, county_name, site_num ORDER BY period_start)
)
SELECT code, state_name, county_name, site_num, period_start, mean_value, prev_period_start, prev_mean,
       CAST(period_start - prev_period_start AS INTEGER) AS periods_elapsed,
       mean_value - prev_mean AS change,
       (mean_value - prev_mean) / (period_start - prev_period_start) AS change_per_period,
       CASE WHEN prev_mean <> 0 THEN (mean_value - prev_mean) / prev_mean END AS relative_change
FROM l

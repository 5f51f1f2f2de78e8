-- Air quality index per site-day: the range with the highest lower end reached, else the lowest one.
WITH dm AS (
  SELECT code, state_name, county_name, site_num, date_GMT, avg(value) AS daily_mean
  FROM r
  WHERE state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL AND date_GMT IS NOT NULL
  GROUP BY ALL
), choice AS (
  SELECT dm.*, b.*, row_number() OVER (
           PARTITION BY code, state_name, county_name, site_num, date_GMT
           ORDER BY b.conc_low <= round(daily_mean, 9) DESC,
                    CASE WHEN b.conc_low <= round(daily_mean, 9) THEN -b.conc_low ELSE b.conc_low END, b.breakpoint_id) AS _n
  FROM dm JOIN aqi_breakpoints b ON b.parameter_code = dm.code AND b.averaging = 'day' AND b.conc_high > b.conc_low
  WHERE daily_mean IS NOT NULL
)
SELECT code, state_name, county_name, site_num, date_GMT, daily_mean, category,
       greatest(CAST(index_low AS DOUBLE), least(CAST(index_high AS DOUBLE),
         index_low + (index_high - index_low) * (round(daily_mean, 9) - conc_low) / (conc_high - conc_low))) AS aqi
FROM choice
WHERE _n = 1

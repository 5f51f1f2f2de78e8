-- Yearly air-quality report per county, each day judged by its worst site and pollutant.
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
), county_day AS (
  SELECT state_name, county_name, date_GMT, year(date_GMT) AS year, code, category, round(greatest(CAST(index_low AS DOUBLE), least(CAST(index_high AS DOUBLE),
           index_low + (index_high - index_low) * (round(daily_mean, 9) - conc_low) / (conc_high - conc_low))), 6) AS aqi,
         row_number() OVER (PARTITION BY state_name, county_name, date_GMT ORDER BY aqi DESC, code, site_num) AS place
  FROM choice WHERE _n = 1
), worst AS (
  SELECT * FROM county_day WHERE place = 1
), main AS (
  SELECT state_name, county_name, year, code, row_number() OVER (PARTITION BY state_name, county_name, year ORDER BY count(*) DESC, code) AS place
  FROM worst GROUP BY state_name, county_name, year, code
)
SELECT w.state_name, w.county_name, CAST(w.year AS INTEGER) AS year, count(*) AS days,
       count(*) FILTER (WHERE category = 'good') AS good_days, count(*) FILTER (WHERE category = 'fair') AS fair_days,
       count(*) FILTER (WHERE category = 'poor') AS poor_days, count(*) FILTER (WHERE category = 'very poor') AS very_poor_days,
       count(*) FILTER (WHERE category = 'severe') AS severe_days, median(aqi) AS median_aqi, max(aqi) AS max_aqi,
       (list(date_GMT ORDER BY aqi DESC, date_GMT))[1] AS max_day, any_value(m.code) AS main_code
FROM worst w JOIN main m ON m.state_name = w.state_name AND m.county_name = w.county_name AND m.year = w.year AND m.place = 1
GROUP BY w.state_name, w.county_name, w.year

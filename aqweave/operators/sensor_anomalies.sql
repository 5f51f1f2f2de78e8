-- Readings more than 5 median absolute deviations from their site's monthly median.
WITH base AS (
  SELECT *, date_trunc('month', date_GMT) AS _m FROM r
  WHERE value IS NOT NULL AND state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL
    AND date_GMT IS NOT NULL
), med AS (
  SELECT code, state_name, county_name, site_num, _m, quantile_cont(value, 0.5) AS median
  FROM base GROUP BY ALL
), mad AS (
  SELECT b.code, b.state_name, b.county_name, b.site_num, b._m,
         quantile_cont(abs(b.value - m.median), 0.5) AS mad
  FROM base b JOIN med m USING (code, state_name, county_name, site_num, _m)
  GROUP BY ALL
)
SELECT b.code, b.state_name, b.county_name, b.site_num, b.date_GMT, b.time_GMT, b.value, m.median, d.mad,
       abs(b.value - m.median) / d.mad AS score
FROM base b
JOIN med m USING (code, state_name, county_name, site_num, _m)
JOIN mad d USING (code, state_name, county_name, site_num, _m)
WHERE d.mad > 0 AND abs(b.value - m.median) > 5 * d.mad

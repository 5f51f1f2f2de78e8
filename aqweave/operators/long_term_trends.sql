-- Median change per year between equal months, with the two-sided seasonal Kendall test; the normal distribution by Simpson's rule.
WITH site_day AS (
  SELECT code, source_year, state_name, county_name, site_num, date_GMT, avg(value) AS m,
         CASE WHEN code IN ('PRESS', 'RH_DP', 'TEMP', 'WIND') THEN 1 WHEN code IN ('42101', '42401', '42602', '44201') THEN 2 ELSE 4 END AS family
  FROM r
  WHERE source_year IS NOT NULL AND state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL AND date_GMT IS NOT NULL
  GROUP BY ALL
), joined AS (
  SELECT *, bit_or(family) OVER (PARTITION BY source_year, state_name, county_name, site_num, date_GMT) AS families FROM site_day
), monthly AS (
  SELECT state_name, county_name, label, unit, year(date_GMT) AS y, month(date_GMT) AS mon, round(avg(m), 9) AS v
  FROM joined JOIN parameter_catalog c USING (code)
  WHERE CASE c.family WHEN 'particulates' THEN families & 5 = 5 ELSE families & 3 = 3 END
  GROUP BY ALL HAVING avg(m) IS NOT NULL
), pairs AS (
  SELECT a.state_name, a.county_name, a.label, median((b.v - a.v) / (b.y - a.y)) AS slope, CAST(sum(sign(b.v - a.v)) AS BIGINT) AS s
  FROM monthly a JOIN monthly b ON b.state_name = a.state_name AND b.county_name = a.county_name AND b.label = a.label AND b.mon = a.mon AND b.y > a.y
  GROUP BY ALL
), ties AS (
  SELECT state_name, county_name, label, mon, v, count(*) AS t FROM monthly GROUP BY ALL
), spread AS (
  SELECT state_name, county_name, label, mon, sum(t) AS n, sum(t * (t - 1) * (2 * t + 5)) AS tied FROM ties GROUP BY ALL
), variance AS (
  SELECT state_name, county_name, label, CAST(sum(n) AS BIGINT) AS months, sum(n * (n - 1) * (2 * n + 5) - tied) / 18 AS v FROM spread GROUP BY ALL
), scored AS (
  SELECT p.*, months, CASE WHEN s = 0 THEN 0 ELSE (abs(s) - 1) / sqrt(v) END AS z FROM pairs p JOIN variance USING (state_name, county_name, label)
)
SELECT s.state_name, s.county_name, s.label, c.unit, months, slope, s,
       round(1 - 2 * z / 3000 / sqrt(2 * pi()) * list_sum(list_transform(range(1001),
         lambda k: CASE WHEN k IN (0, 1000) THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END * exp(-pow(z * k / 1000, 2) / 2))), 6) AS p_value
FROM scored s JOIN parameter_catalog c ON c.label = s.label

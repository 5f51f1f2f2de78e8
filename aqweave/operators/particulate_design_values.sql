-- Yearly fine particulate figures per site: mean of quarterly means, 98th percentile day, and their means over three years.
WITH d AS (
  SELECT state_name, county_name, site_num, date_GMT, year(date_GMT) AS y, quarter(date_GMT) AS q, avg(value) AS m
  FROM r
  WHERE code = '88101' AND value IS NOT NULL AND state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL
    AND date_GMT IS NOT NULL AND time_GMT BETWEEN 0 AND 23
  GROUP BY ALL HAVING count(DISTINCT time_GMT) >= 18
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY state_name, county_name, site_num, y ORDER BY m) AS place,
         count(*) OVER (PARTITION BY state_name, county_name, site_num, y) AS days
  FROM d
), quarters AS (
  SELECT state_name, county_name, site_num, y, q, avg(m) AS m FROM d GROUP BY ALL
), means AS (
  SELECT state_name, county_name, site_num, y, count(*) AS quarters, avg(m) AS annual_mean FROM quarters GROUP BY ALL
), yearly AS (
  SELECT p.state_name, p.county_name, p.site_num, CAST(p.y AS INTEGER) AS year, p.days, quarters, annual_mean, p.m AS p98
  FROM placed p JOIN means USING (state_name, county_name, site_num, y)
  WHERE place = days * 98 // 100 + 1
)
SELECT a.state_name, a.county_name, a.site_num, a.year, a.days, a.quarters, a.annual_mean, a.p98,
       CASE WHEN count(*) = 3 THEN avg(b.annual_mean) END AS annual_design_value, CASE WHEN count(*) = 3 THEN avg(b.p98) END AS daily_design_value
FROM yearly a JOIN yearly b ON b.state_name = a.state_name AND b.county_name = a.county_name AND b.site_num = a.site_num AND b.year BETWEEN a.year - 2 AND a.year
GROUP BY a.state_name, a.county_name, a.site_num, a.year, a.days, a.quarters, a.annual_mean, a.p98

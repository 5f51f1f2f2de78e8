-- Yearly ozone figures per site, from every eight-hour span of the calendar joined with its hourly means.
WITH hourly AS (
  SELECT state_name, county_name, site_num, date_diff('day', DATE '1970-01-01', date_GMT) * 24 + time_GMT AS h, avg(value) AS v
  FROM r
  WHERE code = '44201' AND value IS NOT NULL AND state_name IS NOT NULL AND county_name IS NOT NULL
    AND site_num IS NOT NULL AND date_GMT IS NOT NULL AND time_GMT BETWEEN 0 AND 23
  GROUP BY ALL
), eight AS (
  SELECT state_name, county_name, site_num, h - back AS first_hour, avg(v) AS m
  FROM hourly, range(8) AS t(back)
  GROUP BY ALL
  HAVING count(*) >= 6
), daily AS (
  SELECT state_name, county_name, site_num, DATE '1970-01-01' + CAST(floor(first_hour / 24) AS INTEGER) AS d, max(m) AS top
  FROM eight
  GROUP BY ALL
), yearly AS (
  SELECT state_name, county_name, site_num, CAST(year(d) AS INTEGER) AS year, count(*) AS days, max(top) AS highest,
         list_sort(list(top), 'DESC')[4] AS fourth_highest
  FROM daily
  GROUP BY ALL
)
SELECT y.*, (y.fourth_highest + a.fourth_highest + b.fourth_highest) / 3 AS design_value
FROM yearly y
LEFT JOIN yearly a ON (a.state_name, a.county_name, a.site_num, a.year) = (y.state_name, y.county_name, y.site_num, y.year - 1)
LEFT JOIN yearly b ON (b.state_name, b.county_name, b.site_num, b.year) = (y.state_name, y.county_name, y.site_num, y.year - 2)

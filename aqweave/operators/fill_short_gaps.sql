-- Hourly means per code and site; hours missing between two at most four hours apart lie on the line between them.
WITH hourly AS (
  SELECT code, state_name, county_name, site_num, datediff('day', DATE '1970-01-01', date_GMT) * 24 + time_GMT AS h, avg(value) AS v
  FROM r
  WHERE value IS NOT NULL AND state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL AND date_GMT IS NOT NULL AND time_GMT BETWEEN 0 AND 23
  GROUP BY ALL
), missing AS (
  SELECT a.code, a.state_name, a.county_name, a.site_num, a.h + k AS h, a.v + (b.v - a.v) * k / (b.h - a.h) AS v
  FROM (SELECT *, lead(h) OVER (PARTITION BY code, state_name, county_name, site_num ORDER BY h) AS next_h FROM hourly) a
  JOIN hourly b ON b.code = a.code AND b.state_name = a.state_name AND b.county_name = a.county_name AND b.site_num = a.site_num AND b.h = a.next_h
  CROSS JOIN range(1, 4) steps(k)
  WHERE b.h - a.h <= 4 AND k < b.h - a.h
), both_kinds AS (
  SELECT *, false AS filled FROM hourly UNION ALL SELECT *, true FROM missing
)
SELECT code, state_name, county_name, site_num, CAST(DATE '1970-01-01' + CAST(h // 24 AS INTEGER) AS DATE) AS date_GMT, CAST(h % 24 AS INTEGER) AS time_GMT, v AS value, filled
FROM both_kinds

-- Current particulate level per site and hour: each hour joined with itself and the eleven before, newer ones weighing more.
WITH hourly AS (
  SELECT code, state_name, county_name, site_num, datediff('day', DATE '1970-01-01', date_GMT) * 24 + time_GMT AS h, avg(value) AS v
  FROM r
  WHERE code IN ('81102', '88101', '88502') AND value IS NOT NULL AND state_name IS NOT NULL AND county_name IS NOT NULL
    AND site_num IS NOT NULL AND date_GMT IS NOT NULL AND time_GMT BETWEEN 0 AND 23
  GROUP BY ALL
), hours AS (
  SELECT DISTINCT code, state_name, county_name, site_num, h + unnest([0, 1]) AS h FROM hourly
), recent AS (
  SELECT o.*, c.v, o.h - c.h AS i,
         count(*) FILTER (WHERE o.h - c.h <= 2) OVER w AS last3, count(*) OVER w AS hours, min(c.v) OVER w AS low, max(c.v) OVER w AS high
  FROM hours o JOIN hourly c ON c.code = o.code AND c.state_name = o.state_name AND c.county_name = o.county_name
                            AND c.site_num = o.site_num AND c.h BETWEEN o.h - 11 AND o.h
  WINDOW w AS (PARTITION BY o.code, o.state_name, o.county_name, o.site_num, o.h)
), weighed AS (
  SELECT *, CASE WHEN high > 0 THEN greatest(low / high, 0.5) ELSE 1 END AS weight FROM recent WHERE last3 >= 2
)
SELECT code, state_name, county_name, site_num, CAST(DATE '1970-01-01' + CAST(h // 24 AS INTEGER) AS DATE) AS date_GMT,
       CAST(h % 24 AS INTEGER) AS time_GMT, CAST(any_value(hours) AS INTEGER) AS hours,
       sum(pow(weight, i) * v) / sum(pow(weight, i)) AS nowcast
FROM weighed
GROUP BY code, state_name, county_name, site_num, h

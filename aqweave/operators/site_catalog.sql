-- Sites with their most frequent coordinates, coordinate pairs, active period, codes and rows.
WITH s AS (
  SELECT * FROM r WHERE state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL
), pairs AS (
  SELECT state_name, county_name, site_num, latitude, longitude, count(*) AS n
  FROM s WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
), best AS (
  SELECT state_name, county_name, site_num, latitude, longitude,
         row_number() OVER (PARTITION BY state_name, county_name, site_num ORDER BY n DESC, latitude, longitude) AS rk
  FROM pairs
), agg AS (
  SELECT state_name, county_name, site_num, min(date_GMT) AS first_day, max(date_GMT) AS last_day,
         list_sort(list(DISTINCT code)) AS codes, count(*) AS readings
  FROM s GROUP BY ALL
), npairs AS (
  SELECT state_name, county_name, site_num, count(*) AS coordinate_pairs FROM pairs GROUP BY ALL
)
SELECT a.state_name, a.county_name, a.site_num, b.latitude, b.longitude,
       coalesce(p.coordinate_pairs, 0) AS coordinate_pairs, a.first_day, a.last_day, a.codes, a.readings
FROM agg a
LEFT JOIN best b ON b.rk = 1 AND b.state_name = a.state_name AND b.county_name = a.county_name AND b.site_num = a.site_num
LEFT JOIN npairs p ON p.state_name = a.state_name AND p.county_name = a.county_name AND p.site_num = a.site_num

-- Each monitor beside the nearest other site that measures the same code, over the days both have a mean.
WITH placed AS (
  SELECT state_name, county_name, site_num, radians(latitude) AS lat, radians(longitude) AS lon,
         row_number() OVER (PARTITION BY state_name, county_name, site_num ORDER BY count(*) DESC, latitude, longitude) AS place
  FROM r WHERE state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY state_name, county_name, site_num, latitude, longitude
), means AS (
  SELECT code, state_name, county_name, site_num, date_GMT, avg(value) AS m
  FROM r WHERE value IS NOT NULL AND state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL AND date_GMT IS NOT NULL
  GROUP BY ALL
), monitors AS (
  SELECT DISTINCT m.code, p.* EXCLUDE (place)
  FROM means m JOIN placed p ON p.state_name = m.state_name AND p.county_name = m.county_name AND p.site_num = m.site_num AND p.place = 1
), near AS (
  SELECT a.code, a.state_name, a.county_name, a.site_num, b.state_name AS near_state_name, b.county_name AS near_county_name, b.site_num AS near_site_num,
         2 * 6371 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) AS km,
         row_number() OVER (PARTITION BY a.code, a.state_name, a.county_name, a.site_num ORDER BY km, b.state_name, b.county_name, b.site_num) AS place
  FROM monitors a JOIN monitors b ON b.code = a.code AND (b.state_name, b.county_name, b.site_num) <> (a.state_name, a.county_name, a.site_num)
)
SELECT n.* EXCLUDE (place), count(*) AS days,
       CASE WHEN count(*) > 2 AND max(a.m) > min(a.m) AND max(b.m) > min(b.m) THEN corr(a.m, b.m) END AS r, avg(a.m - b.m) AS mean_difference
FROM near n
JOIN means a ON a.code = n.code AND a.state_name = n.state_name AND a.county_name = n.county_name AND a.site_num = n.site_num
JOIN means b ON b.code = n.code AND b.state_name = n.near_state_name AND b.county_name = n.near_county_name AND b.site_num = n.near_site_num AND b.date_GMT = a.date_GMT
WHERE n.place = 1
GROUP BY n.code, n.state_name, n.county_name, n.site_num, n.near_state_name, n.near_county_name, n.near_site_num, n.km

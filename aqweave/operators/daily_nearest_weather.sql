-- Daily means of all pollutants, each missing weather mean taken from the nearest site that has one on that day.
WITH placed AS (
  SELECT state_name, county_name, site_num, latitude, longitude,
         row_number() OVER (PARTITION BY state_name, county_name, site_num ORDER BY count(*) DESC, latitude, longitude) AS place
  FROM r WHERE state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY state_name, county_name, site_num, latitude, longitude
), means AS (
  SELECT code, r.state_name, r.county_name, r.site_num, date_GMT, avg(value) AS v, any_value(radians(p.latitude)) AS lat, any_value(radians(p.longitude)) AS lon
  FROM r LEFT JOIN placed p ON p.state_name = r.state_name AND p.county_name = r.county_name AND p.site_num = r.site_num AND place = 1
  WHERE value IS NOT NULL AND r.state_name IS NOT NULL AND r.county_name IS NOT NULL AND r.site_num IS NOT NULL AND date_GMT IS NOT NULL
  GROUP BY ALL
), days AS (
  SELECT state_name, county_name, site_num, date_GMT, any_value(lat) AS lat, any_value(lon) AS lon,
         max(v) FILTER (WHERE code = '42101') AS CO_avg, max(v) FILTER (WHERE code = '42401') AS SO2_avg, max(v) FILTER (WHERE code = '42602') AS NO2_avg,
         max(v) FILTER (WHERE code = '44201') AS ozone_avg, max(v) FILTER (WHERE code = '81102') AS PM10_mass_avg,
         max(v) FILTER (WHERE code = '88101') AS PM2point5_FRM_avg, max(v) FILTER (WHERE code = '88502') AS PM2point5_nonFRM_avg
  FROM means GROUP BY state_name, county_name, site_num, date_GMT
  HAVING bool_or(code NOT IN ('PRESS', 'RH_DP', 'TEMP', 'WIND'))
), lent AS (
  SELECT d.state_name, d.county_name, d.site_num, d.date_GMT, m.code, m.v, own,
         CASE WHEN own THEN 0 ELSE 2 * 6371 * asin(sqrt(pow(sin((m.lat - d.lat) / 2), 2) + cos(d.lat) * cos(m.lat) * pow(sin((m.lon - d.lon) / 2), 2))) END AS km,
         row_number() OVER (PARTITION BY d.state_name, d.county_name, d.site_num, d.date_GMT, m.code
                            ORDER BY own DESC, km, m.state_name, m.county_name, m.site_num) AS place
  FROM days d JOIN (SELECT * FROM means WHERE code IN ('PRESS', 'RH_DP', 'TEMP', 'WIND')) m ON m.date_GMT = d.date_GMT,
       LATERAL (SELECT m.state_name = d.state_name AND m.county_name = d.county_name AND m.site_num = d.site_num AS own)
  WHERE own OR (m.lat IS NOT NULL AND d.lat IS NOT NULL)
), weather AS (
  SELECT state_name, county_name, site_num, date_GMT,
         max(v) FILTER (WHERE code = 'PRESS') AS pressure_avg, max(v) FILTER (WHERE code = 'RH_DP') AS relative_humidity_avg,
         max(v) FILTER (WHERE code = 'TEMP') AS temperature_avg, max(v) FILTER (WHERE code = 'WIND') AS winds_avg,
         max(km) FILTER (WHERE code = 'PRESS') AS pressure_km, max(km) FILTER (WHERE code = 'RH_DP') AS relative_humidity_km,
         max(km) FILTER (WHERE code = 'TEMP') AS temperature_km, max(km) FILTER (WHERE code = 'WIND') AS winds_km
  FROM lent WHERE place = 1 GROUP BY ALL
)
SELECT d.state_name, d.county_name, d.site_num, d.date_GMT, pressure_avg, relative_humidity_avg, temperature_avg, winds_avg,
       pressure_km, relative_humidity_km, temperature_km, winds_km, CO_avg, SO2_avg, NO2_avg, ozone_avg, PM10_mass_avg, PM2point5_FRM_avg, PM2point5_nonFRM_avg
FROM days d LEFT JOIN weather w ON w.state_name = d.state_name AND w.county_name = d.county_name AND w.site_num = d.site_num AND w.date_GMT = d.date_GMT

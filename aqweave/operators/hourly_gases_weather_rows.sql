-- Rows of the hourly weather-and-gases table without record ids, as a chain of left joins
-- onto the hours that have both a weather row and a gases row.
WITH hr AS (SELECT * FROM r WHERE source_year IS NOT NULL AND state_name IS NOT NULL AND county_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND date_GMT IS NOT NULL AND time_GMT IS NOT NULL),
keys AS (SELECT source_year, state_name, county_name, latitude, longitude, date_GMT, time_GMT FROM hr WHERE code IN ('PRESS', 'RH_DP', 'TEMP', 'WIND')
         INTERSECT SELECT source_year, state_name, county_name, latitude, longitude, date_GMT, time_GMT FROM hr WHERE code IN ('42101', '42401', '42602', '44201'))
SELECT k.source_year, k.state_name, k.county_name, k.latitude, k.longitude, k.date_GMT, k.time_GMT,
       e0.value AS pressure,
       e1.value AS relative_humidity,
       e2.value AS temperature,
       e3.value AS winds,
       e4.value AS CO,
       e4.mdl AS CO_MDL,
       e5.value AS SO2,
       e5.mdl AS SO2_MDL,
       e6.value AS NO2,
       e6.mdl AS NO2_MDL,
       e7.value AS ozone,
       e7.mdl AS ozone_MDL,
       CAST(year(k.date_GMT) AS INTEGER) AS GMT_year, CAST(month(k.date_GMT) AS INTEGER) AS GMT_month,
       CAST(day(k.date_GMT) AS INTEGER) AS GMT_day
FROM keys k
LEFT JOIN hr e0 ON e0.code = 'PRESS' AND e0.source_year = k.source_year AND e0.state_name = k.state_name AND e0.county_name = k.county_name AND e0.latitude = k.latitude AND e0.longitude = k.longitude AND e0.date_GMT = k.date_GMT AND e0.time_GMT = k.time_GMT
LEFT JOIN hr e1 ON e1.code = 'RH_DP' AND e1.source_year = k.source_year AND e1.state_name = k.state_name AND e1.county_name = k.county_name AND e1.latitude = k.latitude AND e1.longitude = k.longitude AND e1.date_GMT = k.date_GMT AND e1.time_GMT = k.time_GMT
LEFT JOIN hr e2 ON e2.code = 'TEMP' AND e2.source_year = k.source_year AND e2.state_name = k.state_name AND e2.county_name = k.county_name AND e2.latitude = k.latitude AND e2.longitude = k.longitude AND e2.date_GMT = k.date_GMT AND e2.time_GMT = k.time_GMT
LEFT JOIN hr e3 ON e3.code = 'WIND' AND e3.source_year = k.source_year AND e3.state_name = k.state_name AND e3.county_name = k.county_name AND e3.latitude = k.latitude AND e3.longitude = k.longitude AND e3.date_GMT = k.date_GMT AND e3.time_GMT = k.time_GMT
LEFT JOIN hr e4 ON e4.code = '42101' AND e4.source_year = k.source_year AND e4.state_name = k.state_name AND e4.county_name = k.county_name AND e4.latitude = k.latitude AND e4.longitude = k.longitude AND e4.date_GMT = k.date_GMT AND e4.time_GMT = k.time_GMT
LEFT JOIN hr e5 ON e5.code = '42401' AND e5.source_year = k.source_year AND e5.state_name = k.state_name AND e5.county_name = k.county_name AND e5.latitude = k.latitude AND e5.longitude = k.longitude AND e5.date_GMT = k.date_GMT AND e5.time_GMT = k.time_GMT
LEFT JOIN hr e6 ON e6.code = '42602' AND e6.source_year = k.source_year AND e6.state_name = k.state_name AND e6.county_name = k.county_name AND e6.latitude = k.latitude AND e6.longitude = k.longitude AND e6.date_GMT = k.date_GMT AND e6.time_GMT = k.time_GMT
LEFT JOIN hr e7 ON e7.code = '44201' AND e7.source_year = k.source_year AND e7.state_name = k.state_name AND e7.county_name = k.county_name AND e7.latitude = k.latitude AND e7.longitude = k.longitude AND e7.date_GMT = k.date_GMT AND e7.time_GMT = k.time_GMT

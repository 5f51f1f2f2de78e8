-- Hourly gases series aligned per coordinates and GMT hour, as a chain of left joins onto the key set.
WITH hr AS (SELECT * FROM r WHERE source_year IS NOT NULL AND state_name IS NOT NULL AND county_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND date_GMT IS NOT NULL AND time_GMT IS NOT NULL AND code IN ('42101', '42401', '42602', '44201')),
keys AS (SELECT DISTINCT source_year, state_name, county_name, latitude, longitude, date_GMT, time_GMT FROM hr)
SELECT k.source_year, k.state_name, k.county_name, k.latitude, k.longitude, k.date_GMT, k.time_GMT,
       e0.value AS CO,
       e0.mdl AS CO_MDL,
       e1.value AS SO2,
       e1.mdl AS SO2_MDL,
       e2.value AS NO2,
       e2.mdl AS NO2_MDL,
       e3.value AS ozone,
       e3.mdl AS ozone_MDL
FROM keys k
LEFT JOIN hr e0 ON e0.code = '42101' AND e0.source_year = k.source_year AND e0.state_name = k.state_name AND e0.county_name = k.county_name AND e0.latitude = k.latitude AND e0.longitude = k.longitude AND e0.date_GMT = k.date_GMT AND e0.time_GMT = k.time_GMT
LEFT JOIN hr e1 ON e1.code = '42401' AND e1.source_year = k.source_year AND e1.state_name = k.state_name AND e1.county_name = k.county_name AND e1.latitude = k.latitude AND e1.longitude = k.longitude AND e1.date_GMT = k.date_GMT AND e1.time_GMT = k.time_GMT
LEFT JOIN hr e2 ON e2.code = '42602' AND e2.source_year = k.source_year AND e2.state_name = k.state_name AND e2.county_name = k.county_name AND e2.latitude = k.latitude AND e2.longitude = k.longitude AND e2.date_GMT = k.date_GMT AND e2.time_GMT = k.time_GMT
LEFT JOIN hr e3 ON e3.code = '44201' AND e3.source_year = k.source_year AND e3.state_name = k.state_name AND e3.county_name = k.county_name AND e3.latitude = k.latitude AND e3.longitude = k.longitude AND e3.date_GMT = k.date_GMT AND e3.time_GMT = k.time_GMT

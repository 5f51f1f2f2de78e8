-- Rows, sites and dates per source year present in R and each loaded code.
WITH codes(code, family) AS (VALUES
  ('PRESS', 'weather'), ('RH_DP', 'weather'), ('TEMP', 'weather'), ('WIND', 'weather'),
  ('42101', 'gases'), ('42401', 'gases'), ('42602', 'gases'), ('44201', 'gases'),
  ('81102', 'particulates'), ('88101', 'particulates'), ('88502', 'particulates')
), years AS (SELECT DISTINCT source_year FROM r),
counts AS (
  SELECT source_year, code, count(*) AS readings,
         count(DISTINCT CASE WHEN state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL
                             THEN (state_name, county_name, site_num) END) AS sites,
         min(date_GMT) AS first_day, max(date_GMT) AS last_day
  FROM r GROUP BY ALL
)
SELECT y.source_year, c.code, c.family, coalesce(n.readings, 0) AS readings, coalesce(n.sites, 0) AS sites,
       n.first_day, n.last_day, coalesce(n.readings, 0) = 0 AS missing
FROM years y CROSS JOIN codes c
LEFT JOIN counts n ON n.source_year = y.source_year AND n.code = c.code

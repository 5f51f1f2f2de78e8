-- Share of readings below their detection limit per code, site and month.
SELECT code, state_name, county_name, site_num, CAST(date_trunc('month', date_GMT) AS DATE) AS month_start,
       count(*) AS with_mdl, count(*) FILTER (WHERE value < mdl) AS below,
       count(*) FILTER (WHERE value < mdl) / count(*) AS share_below
FROM r
WHERE value IS NOT NULL AND mdl IS NOT NULL AND state_name IS NOT NULL AND county_name IS NOT NULL
  AND site_num IS NOT NULL AND date_GMT IS NOT NULL
GROUP BY code, state_name, county_name, site_num, date_trunc('month', date_GMT)

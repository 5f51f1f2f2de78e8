-- Site-days whose rows come from more than one source year.
SELECT state_name, county_name, site_num, date_GMT, list_sort(list(DISTINCT source_year)) AS source_years,
       count(*) AS readings
FROM r
WHERE state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL AND date_GMT IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT source_year) > 1

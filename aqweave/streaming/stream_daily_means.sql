-- After all rows are streamed, the stored daily means equal the daily means over the whole input.
SELECT code, source_year, state_name, county_name, site_num, date_GMT,
       avg(value) AS mean_value, count(value) AS n_values
FROM r
WHERE state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL AND date_GMT IS NOT NULL
GROUP BY ALL

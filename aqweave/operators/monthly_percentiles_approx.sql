-- The values at positions ceil(q * n) of the sorted monthly values, q = 0.5, 0.9, 0.98.
WITH g AS (
  SELECT code, state_name, county_name, site_num, CAST(date_trunc('month', date_GMT) AS DATE) AS month_start,
         list_sort(list(value)) AS v, count(value) AS n
  FROM r
  WHERE value IS NOT NULL AND state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL
    AND date_GMT IS NOT NULL
  GROUP BY code, state_name, county_name, site_num, date_trunc('month', date_GMT)
)
SELECT code, state_name, county_name, site_num, month_start, n,
       v[CAST(greatest(1, ceil(0.5 * n)) AS BIGINT)] AS p50,
       v[CAST(greatest(1, ceil(0.9 * n)) AS BIGINT)] AS p90,
       v[CAST(greatest(1, ceil(0.98 * n)) AS BIGINT)] AS p98
FROM g

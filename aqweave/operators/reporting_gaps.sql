-- Runs of days without a usable value between two reporting days, per code and site.
WITH days AS (
  SELECT DISTINCT code, state_name, county_name, site_num, date_GMT
  FROM r
  WHERE code IS NOT NULL AND state_name IS NOT NULL AND county_name IS NOT NULL AND site_num IS NOT NULL
    AND date_GMT IS NOT NULL AND value IS NOT NULL
), prev AS (
  SELECT *, lag(date_GMT) OVER (PARTITION BY code, state_name, county_name, site_num ORDER BY date_GMT) AS _prev
  FROM days
)
SELECT code, state_name, county_name, site_num, CAST(_prev + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(date_GMT - INTERVAL 1 DAY AS DATE) AS gap_end, CAST(date_GMT - _prev - 1 AS INTEGER) AS days
FROM prev
WHERE date_GMT - _prev > 1

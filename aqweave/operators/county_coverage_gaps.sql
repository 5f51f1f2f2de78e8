-- Runs of days without a usable value in a whole county between two reporting days, per code.
WITH days AS (
  SELECT DISTINCT code, state_name, county_name, date_GMT
  FROM r
  WHERE state_name IS NOT NULL AND county_name IS NOT NULL AND date_GMT IS NOT NULL AND value IS NOT NULL
), nexts AS (
  SELECT *, lead(date_GMT) OVER (PARTITION BY code, state_name, county_name ORDER BY date_GMT) AS _next
  FROM days
)
SELECT code, state_name, county_name, CAST(date_GMT + INTERVAL 1 DAY AS DATE) AS start_day,
       CAST(_next - INTERVAL 1 DAY AS DATE) AS end_day, CAST(_next - date_GMT - 1 AS INTEGER) AS days
FROM nexts
WHERE _next - date_GMT > 1

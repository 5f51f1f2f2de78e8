-- Every listed object with its acceptance, code, year and family under the object-name rule.
WITH listed AS (
  SELECT object_key,
         (starts_with(object_key, 'hourly') OR starts_with(object_key, 'Hourly')) AS _starts,
         string_split(split_part(object_key, '.', 1), '_') AS _tok
  FROM file_listing
), parts AS (
  SELECT object_key, _starts,
         CASE WHEN _tok[2] = 'RH' THEN 'RH_DP' ELSE _tok[2] END AS _code,
         CASE WHEN _tok[2] = 'RH' THEN _tok[4] ELSE _tok[3] END AS _ytext
  FROM listed
), judged AS (
  SELECT object_key, _code,
         TRY_CAST(trim(_ytext) AS INTEGER) AS _year,
         coalesce(_starts AND _code IN ('PRESS', 'RH_DP', 'TEMP', 'WIND', '42101', '42401', '42602',
                                        '44201', '81102', '88101', '88502')
                  AND regexp_matches(_ytext, '^\s*[+-]?[0-9]+\s*$')
                  AND TRY_CAST(trim(_ytext) AS INTEGER) <> 0, false) AS accepted
  FROM parts
)
SELECT object_key, accepted,
       CASE WHEN accepted THEN _code END AS code,
       CASE WHEN accepted THEN _year END AS source_year,
       CASE WHEN NOT accepted THEN NULL
            WHEN _code IN ('PRESS', 'RH_DP', 'TEMP', 'WIND') THEN 'weather'
            WHEN _code IN ('42101', '42401', '42602', '44201') THEN 'gases'
            ELSE 'particulates' END AS family
FROM judged

WITH v AS (
  SELECT DISTINCT ON (access_id) by_who, access_id, access_time
  FROM access_logs WHERE access_time IS NOT NULL
), g AS (
  SELECT access_id, by_who, access_time,
         lag(access_time) OVER (PARTITION BY by_who ORDER BY access_time, access_id) AS previous_time
  FROM v
)
SELECT access_id, by_who, access_time, previous_time,
       CAST(floor((epoch_us(access_time) - epoch_us(previous_time)) / 1e6) AS BIGINT) AS gap_seconds
FROM g
WHERE previous_time IS NOT NULL AND epoch_us(access_time) - epoch_us(previous_time) >= 1209600000000

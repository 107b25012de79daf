WITH v AS (
  SELECT DISTINCT ON (access_id) by_who, access_id, access_time
  FROM access_logs WHERE access_time IS NOT NULL
), g AS (
  SELECT by_who,
         epoch_us(access_time) - epoch_us(lag(access_time) OVER (PARTITION BY by_who ORDER BY access_time, access_id)) AS gap
  FROM v
)
SELECT by_who, count(gap) AS gaps,
       quantile_cont(CAST(gap AS DOUBLE), 0.5) / 1e6 AS median_gap_seconds,
       max(gap) / 1e6 AS max_gap_seconds
FROM g
WHERE gap IS NOT NULL
GROUP BY by_who

WITH v AS (
  SELECT DISTINCT ON (access_id) by_who, access_id, access_time
  FROM access_logs WHERE access_time IS NOT NULL
), w AS (
  SELECT by_who, access_time,
         count(*) OVER (PARTITION BY by_who ORDER BY epoch_us(access_time)
                        RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS n
  FROM v
)
SELECT by_who, max(n) AS peak_visits, arg_min(access_time, (-n, access_time)) AS peak_start
FROM w
GROUP BY by_who
HAVING max(n) >= 30

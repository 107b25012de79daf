WITH w AS (
  SELECT DISTINCT by_who, CAST(date_trunc('week', access_time) AS DATE) AS week
  FROM access_logs
  WHERE access_time >= TIMESTAMP '2026-01-01' AND access_time < TIMESTAMP '2026-07-01'
), c AS (
  SELECT by_who, min(week) AS cohort_week FROM w GROUP BY by_who
)
SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, w.week) // 7 AS INTEGER) AS week_offset, count(*) AS visitors
FROM w JOIN c USING (by_who)
GROUP BY 1, 2

WITH v AS (
  SELECT DISTINCT ON (access_id) by_who, what_page, access_id, access_time
  FROM access_logs WHERE access_time IS NOT NULL
), f AS (
  SELECT *, CASE WHEN lag(access_time) OVER w IS NULL
                   OR epoch_us(access_time) - epoch_us(lag(access_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS starts
  FROM v WINDOW w AS (PARTITION BY by_who ORDER BY access_time, access_id)
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY by_who ORDER BY access_time, access_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM f
)
SELECT by_who, min(access_time) AS session_start, max(access_time) AS session_end,
       count(*) AS visits, count(DISTINCT what_page) AS distinct_pages
FROM s
GROUP BY by_who, session

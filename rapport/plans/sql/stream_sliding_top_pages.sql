WITH v AS (
  SELECT DISTINCT ON (access_id) access_id, what_page, access_time
  FROM access_logs WHERE access_time IS NOT NULL
), w AS (
  SELECT date_trunc('hour', access_time) - to_hours(k) AS window_start, what_page, access_id
  FROM v, range(0, 24) AS r(k)
), c AS (
  SELECT window_start, what_page, count(DISTINCT access_id) AS visits FROM w GROUP BY 1, 2
)
SELECT window_start, CAST(rank AS INTEGER) AS rank, what_page, visits
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY visits DESC, what_page) AS rank FROM c)
WHERE rank <= 10

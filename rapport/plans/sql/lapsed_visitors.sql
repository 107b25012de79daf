SELECT by_who, max(access_time) AS last_visit
FROM access_logs
WHERE access_time >= TIMESTAMP '{as_of}' - INTERVAL 28 DAY
  AND access_time < TIMESTAMP '{as_of}'
GROUP BY by_who
HAVING count(*) FILTER (WHERE access_time >= TIMESTAMP '{as_of}' - INTERVAL 14 DAY) = 0

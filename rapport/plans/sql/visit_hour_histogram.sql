SELECT CAST(hour(access_time) AS INTEGER) AS hour,
       replace(lower(trim(access_type)), ' ', '_') AS access_type,
       count(DISTINCT access_id) AS visits
FROM access_logs
WHERE access_time IS NOT NULL
GROUP BY ALL

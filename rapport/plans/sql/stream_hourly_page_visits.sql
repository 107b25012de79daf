SELECT what_page, date_trunc('hour', access_time) AS window_start,
       date_trunc('hour', access_time) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT access_id) AS visits
FROM access_logs
WHERE access_time IS NOT NULL
GROUP BY 1, 2, 3

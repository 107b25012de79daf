SELECT what_page, replace(lower(trim(access_type)), ' ', '_') AS access_type, count(*) AS visits
FROM access_logs
GROUP BY ALL

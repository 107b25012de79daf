SELECT CAST(access_time AS DATE) AS visit_date,
       count(DISTINCT by_who) AS active_visitors,
       count(DISTINCT access_id) AS visits
FROM access_logs
WHERE access_time IS NOT NULL
GROUP BY 1

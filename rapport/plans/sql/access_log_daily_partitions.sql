SELECT CAST(access_time AS DATE) AS visit_date, count(DISTINCT access_id) AS visits
FROM access_logs
GROUP BY 1

SELECT by_who,
       min(access_time) AS first_visit,
       max(access_time) AS last_visit,
       count(DISTINCT access_id) AS visits,
       count(DISTINCT CAST(access_time AS DATE)) AS active_days
FROM access_logs
GROUP BY by_who

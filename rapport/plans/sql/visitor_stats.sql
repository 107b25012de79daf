SELECT by_who AS person_id, count(*) AS total_accesses, count(DISTINCT what_page) AS distinct_pages
FROM access_logs
GROUP BY by_who

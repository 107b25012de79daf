SELECT by_who AS person_id, count(*) AS self_visits
FROM access_logs
WHERE by_who = what_page
GROUP BY by_who

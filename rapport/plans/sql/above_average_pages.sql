WITH p AS (SELECT what_page, count(*) AS visits FROM access_logs GROUP BY what_page)
SELECT what_page, visits FROM p WHERE visits > (SELECT avg(visits) FROM p)

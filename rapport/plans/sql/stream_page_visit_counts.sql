SELECT what_page, count(DISTINCT access_id) AS visits FROM access_logs GROUP BY what_page

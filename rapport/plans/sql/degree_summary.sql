SELECT count(*) AS total_degree,
       count(DISTINCT person_id) AS total_people,
       CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT person_id), 0) AS avg_degree
FROM (SELECT person_id FROM friendships UNION ALL SELECT my_friend FROM friendships)

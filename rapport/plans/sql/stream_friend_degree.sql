WITH f AS (SELECT DISTINCT ON (friend_rel) * FROM friendships)
SELECT person_id, count(*) AS degree
FROM (SELECT person_id FROM f UNION ALL SELECT my_friend FROM f)
GROUP BY person_id

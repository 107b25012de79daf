WITH f AS (SELECT DISTINCT person_id, my_friend FROM friendships),
v AS (SELECT DISTINCT by_who, what_page FROM access_logs)
SELECT f.person_id, count(*) AS friends, count(v.by_who) AS visited_friends,
       CAST(count(v.by_who) AS DOUBLE) / count(*) AS coverage
FROM f LEFT JOIN v ON v.by_who = f.person_id AND v.what_page = f.my_friend
GROUP BY f.person_id

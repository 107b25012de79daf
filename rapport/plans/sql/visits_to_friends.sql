WITH f AS (SELECT DISTINCT person_id, my_friend FROM friendships)
SELECT a.by_who,
       count(*) FILTER (WHERE a.what_page <> a.by_who AND f.person_id IS NOT NULL) AS friend_visits,
       count(*) FILTER (WHERE a.what_page = a.by_who) AS own_visits,
       count(*) FILTER (WHERE a.what_page <> a.by_who AND f.person_id IS NULL) AS other_visits
FROM access_logs a LEFT JOIN f ON f.person_id = a.by_who AND f.my_friend = a.what_page
GROUP BY a.by_who

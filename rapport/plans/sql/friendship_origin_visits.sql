WITH listings AS (
  SELECT DISTINCT friend_rel, person_id, my_friend, friends_since FROM friendships
), visits AS (
  SELECT DISTINCT access_id, by_who, what_page, access_time FROM access_logs
), ranked AS (
  SELECT l.*, v.access_id, v.access_time, count(v.access_id) OVER (PARTITION BY l.friend_rel) AS visits_before,
         row_number() OVER (PARTITION BY l.friend_rel ORDER BY v.access_time DESC, v.access_id DESC) AS r
  FROM listings l LEFT JOIN visits v
    ON v.by_who = l.person_id AND v.what_page = l.my_friend AND v.access_time < l.friends_since
)
SELECT friend_rel, person_id, my_friend, friends_since, access_id, access_time, visits_before FROM ranked WHERE r = 1

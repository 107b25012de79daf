WITH erased AS (
  SELECT person_id
  FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY changed_at DESC, change_id DESC) AS r
        FROM profile_changes)
  WHERE r = 1 AND op = 'delete'
), listings AS (
  SELECT person_id, my_friend FROM friendships UNION ALL SELECT person_id, my_friend FROM club_friendships
), named AS (
  SELECT person_id, 'profile' AS kind FROM profiles
  UNION ALL SELECT person_id, 'friendship' FROM listings
  UNION ALL SELECT my_friend, 'friendship' FROM listings WHERE my_friend <> person_id
  UNION ALL SELECT by_who, 'visit' FROM access_logs
  UNION ALL SELECT what_page, 'visit' FROM access_logs WHERE what_page <> by_who
)
SELECT e.person_id, count(*) FILTER (n.kind = 'profile') AS profile_rows,
       count(*) FILTER (n.kind = 'friendship') AS friendship_rows, count(*) FILTER (n.kind = 'visit') AS visit_rows
FROM erased e LEFT JOIN named n ON n.person_id = e.person_id
GROUP BY e.person_id

WITH best AS (
  SELECT person_id, name
  FROM (SELECT *, row_number() OVER (PARTITION BY person_id
                                     ORDER BY name DESC NULLS LAST, nationality DESC NULLS LAST) AS r
        FROM profiles)
  WHERE r = 1
), u AS (
  SELECT f.person_id, count(*) AS unvisited
  FROM (SELECT DISTINCT person_id, my_friend FROM friendships) f
  WHERE NOT EXISTS (SELECT 1 FROM access_logs a WHERE a.by_who = f.person_id AND a.what_page = f.my_friend)
  GROUP BY f.person_id
)
SELECT b.person_id, b.name, u.unvisited FROM best b JOIN u USING (person_id)

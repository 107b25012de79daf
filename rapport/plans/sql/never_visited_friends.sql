WITH best AS (
  SELECT person_id, name
  FROM (SELECT *, row_number() OVER (PARTITION BY person_id
                                     ORDER BY name DESC NULLS LAST, nationality DESC NULLS LAST) AS r
        FROM profiles)
  WHERE r = 1
)
SELECT b.person_id, b.name
FROM best b
WHERE EXISTS (SELECT 1 FROM friendships f WHERE f.person_id = b.person_id)
  AND NOT EXISTS (SELECT 1 FROM friendships f JOIN access_logs a
                    ON a.by_who = f.person_id AND a.what_page = f.my_friend
                  WHERE f.person_id = b.person_id)

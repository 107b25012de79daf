WITH best AS (
  SELECT person_id, name
  FROM (SELECT *, row_number() OVER (PARTITION BY person_id
                                     ORDER BY name DESC NULLS LAST, nationality DESC NULLS LAST) AS r
        FROM profiles)
  WHERE r = 1
)
SELECT b.person_id, b.name
FROM best b
WHERE NOT EXISTS (SELECT 1 FROM access_logs a
                  WHERE a.by_who = b.person_id
                    AND CAST(a.access_time AS DATE) >= DATE '{as_of}' - INTERVAL {days} DAY)

WITH snap AS (
  SELECT person_id, name, nationality, country_code, hobby
  FROM (SELECT *, row_number() OVER (PARTITION BY person_id
                                     ORDER BY name DESC NULLS LAST, nationality DESC NULLS LAST,
                                              country_code DESC NULLS LAST, hobby DESC NULLS LAST) AS r
        FROM profiles)
  WHERE r = 1
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY changed_at DESC, change_id DESC) AS r
                 FROM profile_changes)
  WHERE r = 1
)
SELECT coalesce(l.person_id, s.person_id) AS person_id,
       CASE WHEN l.person_id IS NULL THEN s.name ELSE l.name END AS name,
       CASE WHEN l.person_id IS NULL THEN s.nationality ELSE l.nationality END AS nationality,
       CASE WHEN l.person_id IS NULL THEN s.country_code ELSE l.country_code END AS country_code,
       CASE WHEN l.person_id IS NULL THEN s.hobby ELSE l.hobby END AS hobby
FROM snap s FULL JOIN last l ON s.person_id = l.person_id
WHERE l.person_id IS NULL OR l.op IN ('insert', 'update')

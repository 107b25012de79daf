WITH best AS (
  SELECT person_id, name, nationality
  FROM (SELECT *, row_number() OVER (PARTITION BY person_id
                                     ORDER BY name DESC NULLS LAST, nationality DESC NULLS LAST) AS r
        FROM profiles)
  WHERE r = 1
), hits AS (
  SELECT what_page, count(*) AS n FROM access_logs GROUP BY what_page
)
SELECT coalesce(b.person_id, h.what_page) AS page_id,
       coalesce(b.name, '') AS name,
       coalesce(b.nationality, '') AS nationality,
       coalesce(h.n, 0) AS access_count
FROM best b FULL JOIN hits h ON b.person_id = h.what_page

WITH best AS (
  SELECT person_id, lower(trim(nationality)) AS nationality
  FROM (SELECT *, row_number() OVER (PARTITION BY person_id
                                     ORDER BY name DESC NULLS LAST, nationality DESC NULLS LAST) AS r
        FROM profiles)
  WHERE r = 1 AND nationality IS NOT NULL
)
SELECT v.nationality AS visitor_nationality, o.nationality AS page_nationality, count(*) AS visits
FROM access_logs a JOIN best v ON v.person_id = a.by_who JOIN best o ON o.person_id = a.what_page
GROUP BY 1, 2

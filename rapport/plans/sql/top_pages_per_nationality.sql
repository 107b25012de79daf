WITH best AS (
  SELECT person_id, lower(trim(nationality)) AS nationality
  FROM (SELECT *, row_number() OVER (PARTITION BY person_id
                                     ORDER BY name DESC NULLS LAST, nationality DESC NULLS LAST) AS r
        FROM profiles)
  WHERE r = 1 AND nationality IS NOT NULL
), v AS (
  SELECT b.nationality, a.what_page, count(*) AS visits
  FROM access_logs a JOIN best b ON b.person_id = a.by_who
  GROUP BY 1, 2
)
SELECT nationality, CAST(rank AS INTEGER) AS rank, what_page, visits
FROM (SELECT *, row_number() OVER (PARTITION BY nationality ORDER BY visits DESC, what_page) AS rank FROM v)
WHERE rank <= 5

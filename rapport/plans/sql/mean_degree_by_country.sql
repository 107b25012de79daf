WITH best AS (
  SELECT person_id, nationality
  FROM (SELECT *, row_number() OVER (PARTITION BY person_id
                                     ORDER BY name DESC NULLS LAST, nationality DESC NULLS LAST) AS r
        FROM profiles)
  WHERE r = 1
), d AS (
  SELECT person_id, count(*) AS degree
  FROM (SELECT person_id FROM friendships UNION ALL SELECT my_friend FROM friendships)
  GROUP BY person_id
)
SELECT c.country, count(*) AS people, avg(d.degree) AS mean_degree
FROM d JOIN best b USING (person_id) LEFT JOIN countries c ON lower(trim(b.nationality)) = lower(c.country)
GROUP BY 1

WITH best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_id
                                   ORDER BY name DESC NULLS LAST, nationality DESC NULLS LAST,
                                            country_code DESC NULLS LAST, hobby DESC NULLS LAST) AS r
                 FROM profiles) WHERE r = 1
), h AS (
  SELECT c.country, lower(trim(b.hobby)) AS hobby, count(DISTINCT b.person_id) AS people
  FROM best b JOIN countries c ON lower(trim(b.nationality)) = lower(c.country)
  WHERE b.hobby IS NOT NULL
  GROUP BY 1, 2
)
SELECT country, CAST(rank AS INTEGER) AS rank, hobby, people
FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY people DESC, hobby) AS rank FROM h)
WHERE rank <= 3

WITH snap AS (
  SELECT person_id, name, nationality
  FROM (SELECT *, row_number() OVER (PARTITION BY person_id
                                     ORDER BY name DESC NULLS LAST, nationality DESC NULLS LAST,
                                              country_code DESC NULLS LAST, hobby DESC NULLS LAST) AS r
        FROM profiles)
  WHERE r = 1
), visits AS (
  SELECT DISTINCT access_id, by_who, what_page, access_type, access_time FROM access_logs
), cells AS (
  SELECT v.by_who, CAST(date_trunc('month', v.access_time) AS DATE) AS month, c.country,
         replace(lower(trim(v.access_type)), ' ', '_') AS access_type
  FROM visits v LEFT JOIN snap p ON p.person_id = v.what_page
  LEFT JOIN countries c ON lower(trim(c.country)) = lower(trim(p.nationality))
)
SELECT CAST(3 - grouping(month) - grouping(country) - grouping(access_type) AS INTEGER) AS level,
       month, country, access_type, count(*) AS visits, count(DISTINCT by_who) AS visitors
FROM cells GROUP BY ROLLUP (month, country, access_type)

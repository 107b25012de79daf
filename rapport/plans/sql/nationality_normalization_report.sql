SELECT p.nationality, c.country, count(*) AS profiles
FROM profiles p LEFT JOIN countries c ON lower(trim(p.nationality)) = lower(c.country)
GROUP BY 1, 2

WITH d AS (
  SELECT person_id, count(*) AS degree
  FROM (SELECT person_id FROM friendships UNION ALL SELECT my_friend FROM friendships)
  GROUP BY person_id
)
SELECT person_id, degree FROM d WHERE degree > (SELECT avg(degree) FROM d)

WITH d AS (
  SELECT person_id, count(*) AS degree
  FROM (SELECT person_id FROM friendships UNION ALL SELECT my_friend FROM friendships)
  GROUP BY person_id
)
SELECT degree, count(*) AS people FROM d GROUP BY degree

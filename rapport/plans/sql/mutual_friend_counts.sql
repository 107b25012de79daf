WITH e AS (
  SELECT DISTINCT least(person_id, my_friend) AS a, greatest(person_id, my_friend) AS b
  FROM friendships WHERE person_id <> my_friend
), adj AS (SELECT a AS v, b AS w FROM e UNION ALL SELECT b, a FROM e)
SELECT e.a AS person_a, e.b AS person_b,
       (SELECT count(*) FROM adj x JOIN adj y ON x.w = y.w WHERE x.v = e.a AND y.v = e.b) AS common
FROM e

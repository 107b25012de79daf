WITH e AS (
  SELECT DISTINCT least(person_id, my_friend) AS a, greatest(person_id, my_friend) AS b
  FROM friendships WHERE person_id <> my_friend
), adj AS (SELECT a AS v, b AS w FROM e UNION ALL SELECT b, a FROM e),
conn AS (SELECT v AS w FROM adj GROUP BY v HAVING count(*) <= 1000),
pairs AS (
  SELECT x.w AS p, y.w AS c, count(*) AS mutual
  FROM adj x JOIN adj y ON x.v = y.v AND x.w <> y.w
  WHERE x.v IN (SELECT w FROM conn)
  GROUP BY 1, 2
), cand AS (
  SELECT * FROM pairs WHERE NOT EXISTS (SELECT 1 FROM adj WHERE adj.v = pairs.p AND adj.w = pairs.c)
)
SELECT p AS person_id, CAST(rank AS INTEGER) AS rank, c AS suggestion, mutual
FROM (SELECT *, row_number() OVER (PARTITION BY p ORDER BY mutual DESC, c) AS rank FROM cand)
WHERE rank <= 10

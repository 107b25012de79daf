WITH e AS (
  SELECT DISTINCT least(person_id, my_friend) AS a, greatest(person_id, my_friend) AS b
  FROM friendships WHERE person_id <> my_friend
), t AS (
  SELECT e1.a AS x, e1.b AS y, e2.b AS z
  FROM e e1 JOIN e e2 ON e1.a = e2.a AND e1.b < e2.b JOIN e e3 ON e3.a = e1.b AND e3.b = e2.b
), d AS (SELECT id, count(*) AS degree FROM (SELECT a AS id FROM e UNION ALL SELECT b FROM e) GROUP BY id),
c AS (SELECT id, count(*) AS n FROM (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t) GROUP BY id)
SELECT d.id AS person_id, d.degree, coalesce(c.n, 0) AS triangles,
       coalesce(c.n, 0) / (d.degree * (d.degree - 1) / 2.0) AS coefficient
FROM d LEFT JOIN c USING (id)
WHERE d.degree >= 2

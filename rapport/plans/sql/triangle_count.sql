WITH e AS (
  SELECT DISTINCT least(person_id, my_friend) AS a, greatest(person_id, my_friend) AS b
  FROM friendships WHERE person_id <> my_friend
), t AS (
  SELECT e1.a AS x, e1.b AS y, e2.b AS z
  FROM e e1 JOIN e e2 ON e1.a = e2.a AND e1.b < e2.b JOIN e e3 ON e3.a = e1.b AND e3.b = e2.b
), v AS (SELECT person_id FROM friendships UNION SELECT my_friend FROM friendships),
c AS (SELECT id, count(*) AS n FROM (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t) GROUP BY id)
SELECT v.person_id, coalesce(c.n, 0) AS triangles FROM v LEFT JOIN c ON c.id = v.person_id

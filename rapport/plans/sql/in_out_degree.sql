WITH e AS (SELECT DISTINCT person_id AS src, my_friend AS dst FROM friendships WHERE person_id <> my_friend),
ids AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT ids.id AS person_id,
       (SELECT count(*) FROM e WHERE e.src = ids.id) AS out_degree,
       (SELECT count(*) FROM e WHERE e.dst = ids.id) AS in_degree,
       (SELECT count(*) FROM e JOIN e r ON r.src = e.dst AND r.dst = e.src WHERE e.src = ids.id) AS mutual
FROM ids

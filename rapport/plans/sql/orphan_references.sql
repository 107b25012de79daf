WITH known AS (SELECT DISTINCT person_id AS id FROM profiles),
refs AS (
  SELECT 'friendships' AS table_name, 'person_id' AS column_name, person_id AS id FROM friendships
  UNION ALL SELECT 'friendships', 'my_friend', my_friend FROM friendships
  UNION ALL SELECT 'access_logs', 'by_who', by_who FROM access_logs
  UNION ALL SELECT 'access_logs', 'what_page', what_page FROM access_logs
)
SELECT table_name, column_name, count(*) AS refs,
       count(*) FILTER (WHERE k.id IS NULL) AS orphan_refs,
       count(DISTINCT r.id) FILTER (WHERE k.id IS NULL) AS orphan_ids
FROM refs r LEFT JOIN known k ON k.id = r.id
GROUP BY 1, 2

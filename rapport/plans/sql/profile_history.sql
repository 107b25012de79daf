WITH snap AS (
  SELECT person_id, name, nationality, country_code, hobby
  FROM (SELECT *, row_number() OVER (PARTITION BY person_id
                                     ORDER BY name DESC NULLS LAST, nationality DESC NULLS LAST,
                                              country_code DESC NULLS LAST, hobby DESC NULLS LAST) AS r
        FROM profiles)
  WHERE r = 1
), ev AS (
  SELECT person_id, 0 AS kind, TIMESTAMP '2025-12-31 00:00:00' AS ts, CAST(NULL AS BIGINT) AS change_id, 1 AS opens,
         name, nationality, country_code, hobby
  FROM snap
  UNION ALL
  SELECT person_id, 1, changed_at, change_id, CASE WHEN op IN ('insert', 'update') THEN 1 ELSE 0 END,
         name, nationality, country_code, hobby
  FROM profile_changes
), seq AS (
  SELECT *,
         lead(ts) OVER (PARTITION BY person_id ORDER BY kind, ts, change_id) AS next_at,
         sum(opens) OVER (PARTITION BY person_id ORDER BY kind, ts, change_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM ev
)
SELECT person_id, CAST(version AS INTEGER) AS version, ts AS valid_from, next_at AS valid_to,
       name, nationality, country_code, hobby, next_at IS NULL AS is_current
FROM seq
WHERE opens = 1

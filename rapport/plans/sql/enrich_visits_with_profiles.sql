WITH snap AS (
  SELECT person_id, name, nationality
  FROM (SELECT *, row_number() OVER (PARTITION BY person_id
                                     ORDER BY name DESC NULLS LAST, nationality DESC NULLS LAST,
                                              country_code DESC NULLS LAST, hobby DESC NULLS LAST) AS r
        FROM profiles)
  WHERE r = 1
), visits AS (
  SELECT DISTINCT access_id, by_who, what_page, access_time FROM access_logs
), asked AS (
  SELECT access_id, 'visitor' AS side, by_who AS person_id, access_time FROM visits
  UNION ALL
  SELECT access_id, 'owner', what_page, access_time FROM visits
), found AS (
  SELECT a.access_id, a.side, a.access_time, c.op,
         CASE WHEN c.op IS NULL THEN s.name WHEN c.op <> 'delete' THEN c.name END AS name,
         CASE WHEN c.op IS NULL THEN s.nationality WHEN c.op <> 'delete' THEN c.nationality END AS nationality,
         row_number() OVER (PARTITION BY a.access_id, a.side ORDER BY c.changed_at DESC NULLS LAST, c.change_id DESC) AS r
  FROM asked a
  LEFT JOIN profile_changes c ON c.person_id = a.person_id AND c.changed_at <= a.access_time
  LEFT JOIN snap s ON s.person_id = a.person_id
  WHERE a.access_time IS NOT NULL
)
SELECT v.access_id, v.by_who, v.what_page, v.access_time, a.name AS visitor_name, a.nationality AS visitor_nationality,
       b.name AS owner_name, b.nationality AS owner_nationality
FROM visits v
LEFT JOIN found a ON a.access_id = v.access_id AND a.side = 'visitor' AND a.r = 1
LEFT JOIN found b ON b.access_id = v.access_id AND b.side = 'owner' AND b.r = 1

WITH p AS (
  SELECT least(by_who, what_page) AS person_a, greatest(by_who, what_page) AS person_b,
         count(*) FILTER (WHERE by_who < what_page) AS visits_a_to_b,
         count(*) FILTER (WHERE by_who > what_page) AS visits_b_to_a
  FROM access_logs
  WHERE by_who <> what_page
  GROUP BY 1, 2
)
SELECT * FROM p WHERE visits_a_to_b > 0 AND visits_b_to_a > 0

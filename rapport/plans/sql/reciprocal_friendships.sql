WITH p AS (
  SELECT least(person_id, my_friend) AS person_a, greatest(person_id, my_friend) AS person_b,
         count(*) FILTER (WHERE person_id < my_friend) AS listings_a_to_b,
         count(*) FILTER (WHERE person_id > my_friend) AS listings_b_to_a
  FROM friendships
  WHERE person_id <> my_friend
  GROUP BY 1, 2
)
SELECT * FROM p WHERE listings_a_to_b > 0 AND listings_b_to_a > 0

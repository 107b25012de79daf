SELECT lower(trim(relation)) AS relation, count(*) AS listings,
       count(DISTINCT (person_id, my_friend)) AS distinct_pairs
FROM friendships
GROUP BY 1

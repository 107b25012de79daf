SELECT my_friend AS person_id, count(*) AS in_degree
FROM friendships
WHERE person_id <> my_friend
GROUP BY my_friend

SELECT person_id, list_sort(list(DISTINCT my_friend)) AS friends,
       CAST(count(DISTINCT my_friend) AS INTEGER) AS n_friends
FROM friendships
GROUP BY person_id

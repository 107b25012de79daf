SELECT CAST(date_trunc('month', friends_since) AS DATE) AS month,
       lower(trim(relation)) AS relation,
       count(DISTINCT friend_rel) AS listings
FROM friendships
WHERE friends_since IS NOT NULL
GROUP BY 1, 2

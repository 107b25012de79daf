SELECT lower(trim(name)) AS name_key, count(DISTINCT person_id) AS people,
       list_sort(list(DISTINCT person_id)) AS person_ids
FROM profiles
WHERE name IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT person_id) >= 2

SELECT nationality, count(*) AS citizen_count
FROM profiles
GROUP BY nationality

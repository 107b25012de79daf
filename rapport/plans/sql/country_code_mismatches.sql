SELECT p.person_id, p.nationality, p.country_code, c.dialling_code AS expected_code
FROM profiles p JOIN countries c ON lower(trim(p.nationality)) = lower(c.country)
WHERE p.country_code IS NOT NULL AND p.country_code <> c.dialling_code

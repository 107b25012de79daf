SELECT person_id, name, nationality, country_code, hobby
FROM (SELECT *, row_number() OVER (PARTITION BY person_id
                                   ORDER BY name DESC NULLS LAST, nationality DESC NULLS LAST,
                                            country_code DESC NULLS LAST, hobby DESC NULLS LAST) AS r
      FROM profiles)
WHERE r = 1

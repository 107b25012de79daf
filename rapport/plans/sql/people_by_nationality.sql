SELECT name, hobby
FROM profiles
WHERE lower(nationality) = lower('{nationality}')

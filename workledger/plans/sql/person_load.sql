-- Persons accepted in personal-number order; a repeated non-NULL email is skipped.
WITH p AS (SELECT DISTINCT * FROM person),
     firsts AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY personal_number) AS rn FROM p)
SELECT personal_number, first_name, last_name, email, phone_number, address
FROM firsts WHERE email IS NULL OR rn = 1

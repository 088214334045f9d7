WITH records AS (
    SELECT DISTINCT id, birthdate,
           lower(regexp_replace("first", '[^a-zA-Z]', '', 'g')) AS given,
           lower(regexp_replace("last", '[^a-zA-Z]', '', 'g')) AS surname
    FROM patients
    WHERE given <> '' AND surname <> ''
)
SELECT a.id AS patient_a, b.id AS patient_b, a.birthdate,
       levenshtein(a.given, b.given) + levenshtein(a.surname, b.surname) AS distance
FROM records a JOIN records b ON a.birthdate = b.birthdate AND a.id < b.id
WHERE distance <= 1

SELECT id,
       regexp_replace("first" || ' ' || "last", '[^a-zA-Z \t\n\f\r]', ' ', 'g') AS patient_name,
       regexp_replace("first" || ' ' || "last", '[^a-zA-Z \t\n\f\r]', '', 'g') AS compact_name,
       year(coalesce(deathdate, DATE '2024-06-30')) - year(birthdate) AS age,
       CASE WHEN age <= 20 THEN 'BELOW 21'
            WHEN age <= 90 THEN format('{}1-{}0', (age - 1) // 10, (age + 9) // 10)
            ELSE 'ABOVE 90' END AS age_group
FROM (SELECT DISTINCT * FROM patients)

WITH people AS (
    SELECT id AS patient, year(coalesce(deathdate, DATE '2024-06-30')) - year(birthdate) AS age,
           CASE WHEN age <= 20 THEN 'BELOW 21'
                WHEN age <= 90 THEN format('{}1-{}0', (age - 1) // 10, (age + 9) // 10)
                ELSE 'ABOVE 90' END AS age_group
    FROM patients
),
visits AS (SELECT DISTINCT id AS encounter, patient, age_group FROM encounters JOIN people USING (patient)),
counts AS (
    SELECT age_group, description, count(DISTINCT patient) AS patient_count, count(*) AS num_procedure
    FROM visit_procedures JOIN visits USING (encounter)
    WHERE description IS NOT NULL
    GROUP BY ALL
)
SELECT age_group, row_number() OVER ranking AS place, description, patient_count, num_procedure
FROM counts
WINDOW ranking AS (PARTITION BY age_group ORDER BY patient_count DESC, num_procedure DESC, description)
QUALIFY place <= 10

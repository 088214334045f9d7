WITH people AS (
    SELECT id AS patient, year(coalesce(deathdate, DATE '2024-06-30')) - year(birthdate) AS age,
           CASE WHEN age <= 20 THEN 'BELOW 21'
                WHEN age <= 90 THEN format('{}1-{}0', (age - 1) // 10, (age + 9) // 10)
                ELSE 'ABOVE 90' END AS age_group
    FROM patients
)
SELECT DISTINCT encounters.id, patient, year(start) AS year,
       regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)') AS is_admission,
       date_sub('hour', start, stop) AS stay_hours, age_group, name AS payer_name, total_claim_cost, payer_coverage
FROM encounters LEFT JOIN people USING (patient) LEFT JOIN payers ON payers.id = payer

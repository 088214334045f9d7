WITH admissions AS (
    SELECT *, min(stop) OVER (PARTITION BY patient) AS discharge_date,
           start >= discharge_date AND start <= discharge_date + INTERVAL 30 DAY AS in_window
    FROM encounters
    WHERE regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)') AND patient IS NOT NULL
),
people AS (
    SELECT id AS patient, year(coalesce(deathdate, DATE '2024-06-30')) - year(birthdate) AS age,
           CASE WHEN age <= 20 THEN 'BELOW 21'
                WHEN age <= 90 THEN format('{}1-{}0', (age - 1) // 10, (age + 9) // 10)
                ELSE 'ABOVE 90' END AS age_group
    FROM patients
)
SELECT age_group, count(DISTINCT patient) AS total_discharged,
       count(DISTINCT patient) FILTER (in_window) AS total_readmitted,
       round(10000 * total_readmitted / total_discharged) / 100 AS readmission_rate
FROM admissions JOIN people USING (patient)
GROUP BY age_group
ORDER BY age_group

WITH visits AS (
    SELECT DISTINCT encounters.*, year(start) - year(birthdate) AS age
    FROM encounters JOIN patients ON patients.id = patient
)
SELECT year(start) AS year,
       CASE WHEN age <= 20 THEN 'BELOW 21'
            WHEN age <= 90 THEN format('{}1-{}0', (age - 1) // 10, (age + 9) // 10)
            ELSE 'ABOVE 90' END AS age_group,
       count(DISTINCT patient) AS patient_count, count(*) AS num_encounter,
       round(100 * sum(total_claim_cost) / count(total_claim_cost)) / 100 AS avg_cost,
       round(100 * sum(payer_coverage) / count(payer_coverage)) / 100 AS avg_coverage
FROM visits
WHERE age IS NOT NULL
GROUP BY ALL

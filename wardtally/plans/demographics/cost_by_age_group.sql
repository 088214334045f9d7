WITH people AS (
    SELECT id AS patient, year(coalesce(deathdate, DATE '2024-06-30')) - year(birthdate) AS age,
           CASE WHEN age <= 20 THEN 'BELOW 21'
                WHEN age <= 90 THEN format('{}1-{}0', (age - 1) // 10, (age + 9) // 10)
                ELSE 'ABOVE 90' END AS age_group
    FROM patients
)
SELECT age_group, count(DISTINCT patient) AS patient_count,
       round(100 * sum(total_claim_cost) / count(total_claim_cost)) / 100 AS avg_cost,
       round(100 * sum(payer_coverage) / count(payer_coverage)) / 100 AS avg_coverage,
       round(100 * sum(payer_coverage) / nullif(sum(total_claim_cost), 0)) / 100 AS coverage_percent
FROM encounters JOIN people USING (patient)
GROUP BY ALL
ORDER BY age_group

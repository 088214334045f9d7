WITH people AS (
    SELECT id AS patient, year(coalesce(deathdate, DATE '2024-06-30')) - year(birthdate) AS years,
           regexp_replace("first" || ' ' || "last", '[^a-zA-Z \t\n\f\r]', ' ', 'g') AS patient_name
    FROM patients
)
SELECT patient_name, avg(years) AS age,
       round(100 * sum(total_claim_cost) / count(total_claim_cost)) / 100 AS avg_cost,
       round(100 * sum(payer_coverage) / count(payer_coverage)) / 100 AS avg_coverage
FROM encounters JOIN people USING (patient)
GROUP BY ALL
ORDER BY avg_cost DESC, patient_name NULLS FIRST

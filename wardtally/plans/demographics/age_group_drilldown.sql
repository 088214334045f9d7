SELECT description, count(DISTINCT patient) AS patient_count,
       round(100 * sum(total_claim_cost) / count(total_claim_cost)) / 100 AS avg_cost,
       round(100 * sum(payer_coverage) / count(payer_coverage)) / 100 AS avg_coverage,
       round(100 * sum(payer_coverage) / nullif(sum(total_claim_cost), 0)) / 100 AS coverage_percent
FROM encounters JOIN patients ON patients.id = patient
WHERE year(coalesce(deathdate, DATE '2024-06-30')) - year(birthdate) BETWEEN 31 AND 40
GROUP BY ALL
ORDER BY avg_cost DESC, description NULLS FIRST

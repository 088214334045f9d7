SELECT gender, count(DISTINCT patient) AS patient_count,
       round(100 * sum(total_claim_cost) / count(total_claim_cost)) / 100 AS avg_cost,
       round(100 * sum(payer_coverage) / count(payer_coverage)) / 100 AS avg_coverage
FROM encounters JOIN patients ON patients.id = patient
GROUP BY ALL
ORDER BY avg_cost DESC, gender NULLS FIRST

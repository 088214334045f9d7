SELECT description,
       round(100 * sum(total_claim_cost) / count(total_claim_cost)) / 100 AS avg_cost,
       round(100 * sum(payer_coverage) / count(payer_coverage)) / 100 AS avg_coverage
FROM encounters
GROUP BY ALL
ORDER BY avg_cost DESC, description NULLS FIRST

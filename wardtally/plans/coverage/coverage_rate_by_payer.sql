SELECT name, round(10000 * sum(payer_coverage) / nullif(sum(total_claim_cost), 0)) / 100 AS avg_coverage_rate
FROM encounters JOIN payers ON payers.id = payer
GROUP BY ALL
ORDER BY avg_coverage_rate DESC, name NULLS FIRST

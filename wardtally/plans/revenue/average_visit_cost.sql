SELECT round(100 * sum(total_claim_cost) / count(total_claim_cost)) / 100 AS avg_cost
FROM encounters

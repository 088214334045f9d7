SELECT round(100 * sum(payer_coverage) / nullif(sum(total_claim_cost), 0)) AS cost_cover_percent
FROM encounters

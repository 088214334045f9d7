SELECT date_trunc('month', start)::DATE AS month, encounterclass, count(*) AS num_encounter,
       count(*) FILTER (recorded_at >= TIMESTAMP '2024-01-01') AS num_added,
       sum(total_claim_cost)::DOUBLE AS cost, sum(payer_coverage)::DOUBLE AS coverage
FROM encounters
GROUP BY ALL

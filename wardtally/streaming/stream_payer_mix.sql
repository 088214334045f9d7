SELECT date_trunc('month', start)::DATE AS month, name, count(*) AS total_encounter,
       count(*) FILTER (payer_coverage > 0) AS covered_encounter,
       sum(total_claim_cost)::DOUBLE AS cost, sum(payer_coverage)::DOUBLE AS coverage
FROM encounters JOIN (SELECT DISTINCT id AS payer, name FROM payers) USING (payer)
WHERE start IS NOT NULL
GROUP BY ALL

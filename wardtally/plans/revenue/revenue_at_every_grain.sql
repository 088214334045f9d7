WITH totals AS (
    SELECT grouping(year, encounterclass, payer)::BIGINT AS grain, year, encounterclass, payer,
           count(*) AS num_encounter, sum(total_claim_cost) AS billed, sum(payer_coverage) AS paid
    FROM (SELECT *, year(start) AS year FROM encounters)
    GROUP BY CUBE (year, encounterclass, payer)
)
SELECT grain, year, encounterclass, payer, num_encounter, billed::DOUBLE AS cost, paid::DOUBLE AS coverage,
       (billed - paid)::DOUBLE AS patient_payment,
       round(10000 * paid / nullif(billed, 0)) / 100 AS cover_percent
FROM totals
WHERE num_encounter > 0

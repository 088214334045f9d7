WITH totals AS (
    SELECT encounterclass, count(*) AS num_encounter, sum(total_claim_cost) AS billed, sum(payer_coverage) AS paid
    FROM encounters
    GROUP BY ALL
)
SELECT encounterclass, num_encounter, billed::DOUBLE AS cost, paid::DOUBLE AS coverage,
       (billed - paid)::DOUBLE AS patient_payment,
       round(10000 * paid / nullif(billed, 0)) / 100 AS cover_percent
FROM totals
ORDER BY num_encounter DESC, encounterclass NULLS FIRST

WITH totals AS (SELECT sum(total_claim_cost) AS billed, sum(payer_coverage) AS paid FROM encounters)
SELECT billed::DOUBLE AS cost, paid::DOUBLE AS coverage, (billed - paid)::DOUBLE AS patient_payment
FROM totals

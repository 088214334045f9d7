WITH totals AS (
    SELECT year(start) AS year, patient, count(*) AS num_encounter,
           sum(total_claim_cost) AS billed, sum(payer_coverage) AS paid
    FROM encounters
    WHERE patient IS NOT NULL AND start IS NOT NULL
    GROUP BY ALL
)
SELECT year, row_number() OVER (PARTITION BY year ORDER BY billed - paid DESC, patient) AS place, patient,
       num_encounter, billed::DOUBLE AS cost, paid::DOUBLE AS coverage, (billed - paid)::DOUBLE AS patient_payment
FROM totals
WHERE billed > paid
QUALIFY place <= 100

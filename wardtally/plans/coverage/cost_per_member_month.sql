WITH visits AS (
    SELECT DISTINCT *, date_trunc('month', start) AS month
    FROM encounters WHERE patient IS NOT NULL AND start IS NOT NULL
),
members AS (
    SELECT DISTINCT patient, month + to_months(later::INT) AS covered
    FROM visits LEFT JOIN patients ON patients.id = patient, range(12) following_months(later)
    WHERE later = 0 OR covered <= least(deathdate, (SELECT max(start) FROM visits))
),
assigned AS (
    SELECT patient, covered, first(payer ORDER BY start DESC, id DESC) AS payer,
           count(*) FILTER (month = covered) AS n,
           sum(total_claim_cost) FILTER (month = covered) AS billed,
           sum(payer_coverage) FILTER (month = covered) AS paid
    FROM members JOIN visits USING (patient)
    WHERE month <= covered
    GROUP BY patient, covered
)
SELECT year(covered) AS year, payer, count(*) AS member_months, sum(n)::BIGINT AS num_encounter,
       coalesce(sum(billed), 0)::DOUBLE AS cost, coalesce(sum(paid), 0)::DOUBLE AS coverage,
       cost / member_months AS cost_per_month
FROM assigned
GROUP BY year, payer

WITH RECURSIVE visits AS (
    SELECT DISTINCT encounters.id, name, total_claim_cost AS claim,
           [encounterclass, gender, (year(birthdate) // 10)::VARCHAR] AS traits
    FROM encounters JOIN patients ON patients.id = patient JOIN payers ON payers.id = payer
    WHERE total_claim_cost IS NOT NULL
),
fitted AS (
    SELECT 0 AS step, name, claim, traits, 1::DOUBLE AS weight FROM visits
    UNION ALL
    SELECT step + 1, name, claim, traits,
           weight * (count(*) OVER (PARTITION BY traits[step % 3 + 1]) / count(*) OVER ())
                  * sum(weight) OVER (PARTITION BY name)
                  / sum(weight) OVER (PARTITION BY name, traits[step % 3 + 1])
    FROM fitted
    WHERE step < 30
)
SELECT name, count(*) AS num_encounter, avg(claim) AS avg_cost, sum(weight * claim) / sum(weight) AS adjusted_cost
FROM fitted
WHERE step = 30
GROUP BY ALL

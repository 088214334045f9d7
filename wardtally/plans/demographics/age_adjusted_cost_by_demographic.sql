WITH visits AS (
    SELECT DISTINCT encounters.id, total_claim_cost AS claim, race, gender,
           year(coalesce(deathdate, DATE '2024-06-30')) - year(birthdate) AS age,
           if(age <= 90, greatest((age - 1) // 10, 1), 9) AS band
    FROM encounters JOIN patients ON patients.id = patient
    WHERE total_claim_cost IS NOT NULL
),
weighted AS (
    SELECT *, count(*) OVER (PARTITION BY band) / count(*) OVER (PARTITION BY band, race, gender) AS weight
    FROM visits
)
SELECT race, gender, count(*) AS num_encounter, avg(claim) AS avg_cost,
       sum(weight * claim) / sum(weight) AS adjusted_cost
FROM weighted
GROUP BY ALL

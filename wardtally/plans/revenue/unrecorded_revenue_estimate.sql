WITH visits AS (
    SELECT date_trunc('month', start)::DATE AS month, total_claim_cost AS claim,
           date_diff('month', start, recorded_at) AS delay, date_diff('month', start, DATE '2024-06-30') AS age
    FROM encounters
    WHERE start < DATE '2024-07-01' AND recorded_at < DATE '2024-07-01' AND total_claim_cost IS NOT NULL
),
months AS (SELECT month, age, sum(claim)::DOUBLE AS recorded_cost FROM visits GROUP BY ALL),
steps AS (
    SELECT k, sum(if(delay = k, claim, 0))::DOUBLE AS added,
           greatest(sum(if(delay < k, claim, 0))::DOUBLE, (SELECT avg(recorded_cost) / 2 FROM months)) AS base
    FROM (SELECT DISTINCT delay AS k FROM visits WHERE delay > 0) JOIN visits ON age >= k
    GROUP BY k
)
SELECT month, recorded_cost,
       recorded_cost * (
           SELECT coalesce(product(1 + added / base), 1) FROM steps WHERE k > age AND base > 0
       ) AS expected_cost
FROM months

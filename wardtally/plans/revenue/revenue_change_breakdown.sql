WITH visits AS (
    SELECT * FROM encounters WHERE start < DATE '2024-07-01' AND total_claim_cost IS NOT NULL
),
now AS (
    SELECT encounterclass, description, year(start) AS year, sum(total_claim_cost) AS billed, count(*) AS n
    FROM visits GROUP BY ALL
),
past AS (
    SELECT encounterclass, description, year(start) + 1 AS year, sum(total_claim_cost) AS billed, count(*) AS n
    FROM visits WHERE start < DATE '2023-07-01' GROUP BY ALL
),
classes AS (
    SELECT coalesce(now.encounterclass, past.encounterclass) AS encounterclass, coalesce(now.year, past.year) AS year,
           coalesce(sum(now.billed), 0) AS billed, coalesce(sum(now.n), 0) AS n,
           coalesce(sum(past.billed), 0) AS past_billed, sum(past.n) AS past_n,
           coalesce(sum(now.n * (now.billed / now.n - past.billed / past.n)), 0) AS dearer
    FROM now
    FULL JOIN past ON past.encounterclass IS NOT DISTINCT FROM now.encounterclass
          AND past.description IS NOT DISTINCT FROM now.description AND past.year = now.year
    GROUP BY ALL
)
SELECT encounterclass, year, year < 2024 AS whole_year,
       billed::DOUBLE AS cost, (billed - past_billed)::DOUBLE AS change,
       coalesce((n - past_n) * (past_billed / past_n), change) AS volume_effect, dearer AS price_effect,
       change - volume_effect - price_effect AS mix_effect
FROM classes

WITH claims AS (
    SELECT DISTINCT id, description, year(start) AS year, total_claim_cost
    FROM encounters
    WHERE description IS NOT NULL AND start IS NOT NULL AND total_claim_cost > 0
),
medians AS (
    SELECT description, year, list_sort(list(total_claim_cost))[(count(*) + 1) // 2] AS median_cost
    FROM claims
    GROUP BY description, year
)
SELECT id, description, year, total_claim_cost, median_cost
FROM claims JOIN medians USING (description, year)
WHERE total_claim_cost > 5 * median_cost::DECIMAL(38, 2)

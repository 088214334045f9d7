WITH ranked AS (
    SELECT sum(total_claim_cost) AS total, row_number() OVER (ORDER BY total DESC) AS place,
           count(*) OVER () AS n, sum(total) OVER () AS everything
    FROM encounters
    WHERE patient IS NOT NULL AND total_claim_cost > 0
    GROUP BY patient
),
tops AS (SELECT unnest([1, 5, 10, 20, 50, 100])::BIGINT AS top_percent)
SELECT top_percent, count(*) AS num_patient, sum(total)::DOUBLE AS cost, min(total)::DOUBLE AS lowest_total,
       round(10000 * sum(total) / min(everything)) / 100 AS cost_percent
FROM tops JOIN ranked ON place <= (top_percent * n + 99) // 100
GROUP BY ALL

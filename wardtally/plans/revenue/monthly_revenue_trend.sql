WITH months AS (
    SELECT encounterclass, date_trunc('month', start)::DATE AS month, sum(total_claim_cost) AS billed
    FROM encounters
    WHERE start IS NOT NULL AND total_claim_cost IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT now.encounterclass, now.month, now.billed,
           sum(past.billed) FILTER (year(past.month) = year(now.month)) AS this_year,
           sum(past.billed) FILTER (past.month > now.month - INTERVAL 1 YEAR) AS twelve_months,
           sum(past.billed) FILTER (past.month = now.month - INTERVAL 1 YEAR) AS year_ago
    FROM months now
    JOIN months past ON past.encounterclass IS NOT DISTINCT FROM now.encounterclass AND past.month <= now.month
    GROUP BY ALL
)
SELECT encounterclass, month, billed::DOUBLE AS cost, this_year::DOUBLE AS cost_year_to_date,
       twelve_months::DOUBLE AS cost_last_12_months,
       round(10000 * (billed - year_ago) / nullif(year_ago, 0)) / 100 AS growth_percent
FROM compared

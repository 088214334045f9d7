WITH visits AS (SELECT DISTINCT *, date_trunc('month', recorded_at)::DATE AS loaded FROM encounters),
cells AS (
    SELECT loaded, unnest(['encounterclass', 'description', 'payer', 'total_claim_cost', 'payer_coverage']) AS name,
           unnest([encounterclass, description, payer, NULL, NULL]) AS text,
           unnest([NULL, NULL, NULL, total_claim_cost, payer_coverage]) AS amount
    FROM visits
),
counts AS (
    SELECT month, name, text, amount, text IS NULL AND amount IS NULL AS missing,
           count(*) FILTER (loaded = month) AS in_load, count(*) FILTER (loaded < month) AS in_baseline
    FROM (SELECT DISTINCT loaded AS month FROM visits)
    JOIN cells ON loaded BETWEEN month - INTERVAL 12 MONTH AND month
    GROUP BY month, name, text, amount
),
gaps AS (
    SELECT *, in_load / nullif(sum(in_load) OVER whole, 0) - in_baseline / nullif(sum(in_baseline) OVER whole, 0) AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY month, name, missing)
),
running AS (SELECT *, sum(gap) OVER (PARTITION BY month, name, missing ORDER BY amount) AS gap_so_far FROM gaps)
SELECT month, name AS column_name, sum(in_load)::BIGINT AS num_encounter, sum(in_baseline)::BIGINT AS num_baseline,
       sum(if(missing, in_load, 0)) / num_encounter AS null_share,
       sum(if(missing, in_baseline, 0)) / nullif(num_baseline, 0) AS baseline_null_share,
       coalesce(sum(abs(gap)) FILTER (text IS NOT NULL) / 2,
                max(abs(gap_so_far)) FILTER (amount IS NOT NULL)) AS distance
FROM running
GROUP BY month, name

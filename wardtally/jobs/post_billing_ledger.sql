WITH known AS (
    SELECT * EXCLUDE (recorded_at), recorded_at AS changed_at FROM encounters
    UNION BY NAME
    SELECT * FROM encounter_changes
),
states AS (
    SELECT id, month, op IS DISTINCT FROM 'delete' AS present, payer,
           coalesce(total_claim_cost, 0) AS cost, coalesce(payer_coverage, 0) AS coverage
    FROM (SELECT DISTINCT id, date_trunc('month', changed_at)::DATE AS month FROM known) JOIN known USING (id)
    WHERE changed_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY id, month ORDER BY change_id IS NULL, changed_at DESC, change_id DESC) = 1
),
steps AS (
    SELECT *, lag(present, 1, false) OVER visit AS was_present, lag(payer) OVER visit AS old_payer,
           lag(cost) OVER visit AS old_cost, lag(coverage) OVER visit AS old_coverage
    FROM states
    WINDOW visit AS (PARTITION BY id ORDER BY month)
),
postings AS (
    SELECT month, payer, if(was_present, 'moved_in', 'new') AS kind, cost, coverage FROM steps
    WHERE present AND (NOT was_present OR payer IS DISTINCT FROM old_payer)
    UNION ALL
    SELECT month, old_payer, if(present, 'moved_out', 'cancelled'), -old_cost, -old_coverage FROM steps
    WHERE was_present AND (NOT present OR payer IS DISTINCT FROM old_payer)
    UNION ALL
    SELECT month, payer, 'corrected', cost - old_cost, coverage - old_coverage FROM steps
    WHERE present AND was_present AND payer IS NOT DISTINCT FROM old_payer
      AND (cost <> old_cost OR coverage <> old_coverage)
)
SELECT month, payer, kind, count(*) AS num_posting, sum(cost)::DOUBLE AS cost, sum(coverage)::DOUBLE AS coverage
FROM postings
GROUP BY ALL

WITH known AS (
    SELECT * EXCLUDE (recorded_at), recorded_at AS changed_at FROM encounters
    UNION BY NAME
    SELECT * FROM encounter_changes
),
current_version AS (
    SELECT * FROM known WHERE changed_at <= TIMESTAMP '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id IS NULL, changed_at DESC, change_id DESC) = 1
),
next_change AS (
    SELECT id, min(changed_at) AS valid_to FROM encounter_changes WHERE changed_at > TIMESTAMP '2024-01-01' GROUP BY id
)
SELECT id, start, stop, patient, payer, encounterclass, description, total_claim_cost, payer_coverage,
       change_id AS last_change_id, changed_at AS valid_from, valid_to
FROM current_version LEFT JOIN next_change USING (id)
WHERE op IS DISTINCT FROM 'delete'

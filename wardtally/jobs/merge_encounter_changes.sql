WITH latest AS (
    SELECT *
    FROM (SELECT * FROM encounters UNION ALL BY NAME SELECT * FROM encounter_changes)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT id, start, stop, patient, payer, encounterclass, description, total_claim_cost, payer_coverage,
       change_id AS last_change_id
FROM latest
WHERE op IS DISTINCT FROM 'delete'

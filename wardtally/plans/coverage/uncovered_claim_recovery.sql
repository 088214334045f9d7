WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_id IS NOT NULL, dated, change_id) AS turn
    FROM (
        SELECT id, NULL AS change_id, recorded_at AS dated, false AS deleted, payer,
               total_claim_cost AS claim, payer_coverage AS paid
        FROM encounters
        UNION
        SELECT id, change_id, changed_at, op = 'delete', payer,
               if(op = 'delete', NULL, total_claim_cost), if(op = 'delete', NULL, payer_coverage)
        FROM encounter_changes
    )
),
denials AS (SELECT * FROM versions WHERE claim > 0 AND paid = 0 QUALIFY turn = min(turn) OVER (PARTITION BY id)),
endings AS (SELECT * FROM versions QUALIFY turn = max(turn) OVER (PARTITION BY id)),
waits AS (
    SELECT id, min(epoch_us(later.dated) - epoch_us(denials.dated)) / 86400e6 AS days
    FROM denials JOIN versions later USING (id)
    WHERE later.turn > denials.turn AND later.paid > 0
    GROUP BY id
)
SELECT denials.payer, count(*) AS num_denied, sum(denials.claim)::DOUBLE AS denied_cost,
       count(*) FILTER (endings.deleted) AS num_cancelled, count(*) FILTER (endings.paid > 0) AS num_recovered,
       sum(if(endings.paid > 0, endings.paid, 0))::DOUBLE AS recovered_coverage,
       avg(days) FILTER (endings.paid > 0) AS avg_days
FROM denials JOIN endings USING (id) LEFT JOIN waits USING (id)
GROUP BY ALL

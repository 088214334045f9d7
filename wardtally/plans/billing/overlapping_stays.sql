WITH stays AS (
    SELECT DISTINCT id, patient, start, stop, total_claim_cost
    FROM encounters
    WHERE regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)') AND stop > start AND total_claim_cost > 0
)
SELECT stay.*, earlier.id AS earlier_id,
       date_sub('hour', stay.start, least(stay.stop, earlier.stop)) AS overlap_hours
FROM stays stay JOIN stays earlier ON earlier.patient = stay.patient AND earlier.stop > stay.start
WHERE (earlier.start, earlier.id) < (stay.start, stay.id)
QUALIFY row_number() OVER (PARTITION BY stay.id ORDER BY earlier.stop DESC, earlier.id DESC) = 1

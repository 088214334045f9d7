WITH split AS (
    SELECT line_id, line,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){9}') AS well_formed,
           [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM encounter_extract
),
checked AS (
    SELECT line_id, fields,
           -- A time is well written if it survives being read and printed again.
           [strftime(try_cast(field[:19] AS TIMESTAMP), '%Y-%m-%dT%H:%M:%SZ') IS DISTINCT FROM field
            OR field LIKE '0000%' FOR field IN fields[2:3]] AS bad_times,
           [NOT regexp_full_match(field, '-?[0-9]{1,16}(\.[0-9]{1,2})?') FOR field IN fields[8:9]] AS bad_amounts,
           CASE WHEN regexp_matches(line, '^[Ii][Dd],[Ss](?i)tart,') THEN 'header'
                WHEN well_formed IS NOT TRUE THEN 'bad_shape'
                WHEN fields[1] IS NULL THEN 'no_id'
                WHEN list_contains(bad_times, true) THEN 'bad_time'
                WHEN list_contains(bad_amounts, true) THEN 'bad_amount'
                ELSE 'ok' END AS status
    FROM split
)
SELECT line_id, status, kept[1] AS id, kept[2][:19]::TIMESTAMP AS start, kept[3][:19]::TIMESTAMP AS stop,
       kept[4] AS patient, kept[5] AS payer, kept[6] AS encounterclass, kept[7] AS description,
       kept[8]::DECIMAL(18, 2) AS total_claim_cost, kept[9]::DECIMAL(18, 2) AS payer_coverage
FROM (SELECT *, if(status = 'ok', fields, NULL) AS kept FROM checked)

WITH RECURSIVE split AS (
    SELECT [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM encounter_extract
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){9}')
      AND NOT regexp_matches(line, '^[Ii][Dd],[Ss](?i)tart,')
),
accepted AS MATERIALIZED (
    SELECT fields FROM split
    WHERE fields[1] IS NOT NULL
      AND NOT list_contains([strftime(try_cast(field[:19] AS TIMESTAMP), '%Y-%m-%dT%H:%M:%SZ') IS DISTINCT FROM field
                             OR field LIKE '0000%' FOR field IN fields[2:3]], true)
      AND NOT list_contains([NOT regexp_full_match(field, '-?[0-9]{1,16}(\.[0-9]{1,2})?')
                             FOR field IN fields[8:9]], true)
),
visit_rows AS (
    SELECT 'encounters' AS table_name, id, patient, start, stop FROM encounters
    UNION ALL
    SELECT 'encounter_changes', id, patient, start, stop FROM encounter_changes
    UNION ALL
    SELECT 'encounter_extract', fields[1], fields[4], fields[2][:19]::TIMESTAMP, fields[3][:19]::TIMESTAMP FROM accepted
),
links AS (
    SELECT patient AS member, same_as AS other FROM patient_links UNION SELECT same_as, patient FROM patient_links
),
reached AS (
    SELECT id, id AS member FROM patients
    UNION
    SELECT id, other FROM reached JOIN links USING (member) WHERE other IN (SELECT id FROM patients)
),
old_patients AS (
    SELECT reached.id FROM reached JOIN visit_rows ON patient = member
    GROUP BY reached.id HAVING max(greatest(start, stop)) < TIMESTAMP '2019-07-01'
),
old_visits AS (
    SELECT id FROM visit_rows WHERE patient IS NOT NULL GROUP BY id HAVING bool_and(patient IN (FROM old_patients))
),
judged AS (
    SELECT table_name, patient IN (FROM old_patients) OR id IN (FROM old_visits) AS archived FROM visit_rows
    UNION ALL
    SELECT 'visit_procedures', encounter IN (FROM old_visits) FROM visit_procedures
    UNION ALL
    SELECT 'patients', id IN (FROM old_patients) FROM patients
    UNION ALL
    SELECT 'patient_links', patient IN (FROM old_patients) OR same_as IN (FROM old_patients) FROM patient_links
),
sizes (table_name, num_row) AS (
    VALUES ('encounters', (SELECT count(*) FROM encounters)),
           ('encounter_changes', (SELECT count(*) FROM encounter_changes)),
           ('encounter_extract', (SELECT count(*) FROM encounter_extract)),
           ('visit_procedures', (SELECT count(*) FROM visit_procedures)),
           ('patients', (SELECT count(*) FROM patients)),
           ('patient_links', (SELECT count(*) FROM patient_links)),
           ('payers', (SELECT count(*) FROM payers))
)
SELECT table_name, num_row - count(*) FILTER (archived) AS num_kept, count(*) FILTER (archived) AS num_archived
FROM sizes LEFT JOIN judged USING (table_name)
GROUP BY table_name, num_row

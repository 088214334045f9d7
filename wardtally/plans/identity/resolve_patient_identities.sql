WITH RECURSIVE links AS (
    SELECT patient AS member, same_as AS other FROM patient_links
    UNION
    SELECT same_as, patient FROM patient_links
),
reached AS (
    SELECT id, id AS member FROM patients
    UNION
    SELECT id, other FROM reached JOIN links USING (member) WHERE other IN (SELECT id FROM patients)
),
visits AS (SELECT patient AS member, count(DISTINCT id) AS n FROM encounters GROUP BY ALL)
SELECT id, min(member) AS person_id, count(*) AS num_record, coalesce(sum(n), 0)::BIGINT AS num_encounter
FROM reached LEFT JOIN visits USING (member)
GROUP BY ALL

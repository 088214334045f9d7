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
people AS (SELECT id AS patient, min(member) AS person, count(*) AS records FROM reached GROUP BY ALL),
stays AS (
    SELECT DISTINCT id, patient, start, stop, coalesce(person, patient) AS person_id, coalesce(records, 1) AS num_record
    FROM encounters LEFT JOIN people USING (patient)
    WHERE patient IS NOT NULL AND regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)')
),
discharges AS (
    SELECT stay.id, stay.person_id, stay.num_record, bool_and(back.patient <> stay.patient) AS missed
    FROM stays stay
    LEFT JOIN stays back ON back.person_id = stay.person_id AND back.id <> stay.id
          AND back.start BETWEEN stay.stop AND stay.stop + INTERVAL 30 DAY
    WHERE stay.stop IS NOT NULL
    GROUP BY ALL
)
SELECT person_id, num_record, count(*) AS total_discharged, count(missed) AS total_readmitted,
       count(*) FILTER (missed) AS num_missed,
       round(10000 * total_readmitted / total_discharged) / 100 AS readmission_rate
FROM discharges
GROUP BY person_id, num_record

WITH patient_years AS (
    SELECT patient, year(start) AS year, count(*) AS stays
    FROM encounters
    WHERE regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)')
    GROUP BY ALL
)
SELECT year, nullif(count(*) FILTER (stays = 1), 0) AS admitted_patient,
       nullif(count(*) FILTER (stays > 1), 0) AS readmitted_patient
FROM patient_years
GROUP BY ALL
ORDER BY year NULLS FIRST

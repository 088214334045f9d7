WITH admissions AS (
    SELECT *, min(stop) OVER (PARTITION BY patient) AS discharge_date,
           start >= discharge_date AND start <= discharge_date + INTERVAL 30 DAY AS in_window
    FROM encounters
    WHERE regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)') AND patient IS NOT NULL
),
matches AS (SELECT patient, id, start, total_claim_cost FROM admissions WHERE in_window)
SELECT patient, discharge_date, id AS readmission_id, start AS readmission_date, total_claim_cost
FROM (SELECT DISTINCT patient, discharge_date FROM admissions) LEFT JOIN matches USING (patient)

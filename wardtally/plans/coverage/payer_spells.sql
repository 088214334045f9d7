WITH visits AS (
    -- The two numberings keep their distance exactly as long as the payer stays the same.
    SELECT patient, payer, start,
           row_number() OVER (PARTITION BY patient ORDER BY start, id) AS visit_no,
           row_number() OVER (PARTITION BY patient, payer ORDER BY start, id) AS payer_visit_no
    FROM (SELECT DISTINCT * FROM encounters)
    WHERE patient IS NOT NULL AND payer IS NOT NULL AND start IS NOT NULL
)
SELECT patient, row_number() OVER history AS spell_no, payer, lag(payer) OVER history AS previous_payer,
       min(start) AS first_start, max(start) AS last_start, count(*) AS num_encounter
FROM visits
GROUP BY patient, payer, visit_no - payer_visit_no
WINDOW history AS (PARTITION BY patient ORDER BY min(visit_no))

WITH admissions AS (
    SELECT *, min(stop) OVER (PARTITION BY patient) AS discharge_date,
           start >= discharge_date AND start <= discharge_date + INTERVAL 30 DAY AS in_window
    FROM encounters
    WHERE regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)') AND patient IS NOT NULL
)
SELECT patient, discharge_date, count(*) AS discharge_count, count(*) FILTER (in_window) AS num_readmission
FROM admissions
GROUP BY ALL

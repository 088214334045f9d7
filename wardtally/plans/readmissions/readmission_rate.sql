WITH admissions AS (
    SELECT *, min(stop) OVER (PARTITION BY patient) AS discharge_date,
           start >= discharge_date AND start <= discharge_date + INTERVAL 30 DAY AS in_window
    FROM encounters
    WHERE regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)') AND patient IS NOT NULL
),
per_patient AS (SELECT count(*) FILTER (in_window) AS matches FROM admissions GROUP BY patient)
SELECT coalesce(sum(greatest(matches, 1)), 0)::BIGINT AS total_discharged,
       coalesce(sum(matches), 0)::BIGINT AS total_readmitted,
       round(10000 * total_readmitted / nullif(total_discharged, 0)) / 100 AS readmission_rate
FROM per_patient

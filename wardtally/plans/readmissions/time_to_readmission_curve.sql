WITH admissions AS (
    SELECT patient, start, min(stop) OVER (PARTITION BY patient) AS discharged,
           least(deathdate, DATE '2024-06-30') AS followed_until
    FROM encounters JOIN patients ON patients.id = patient
    WHERE regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)')
),
followed AS (
    SELECT min(start::DATE) FILTER (start > discharged AND start::DATE <= followed_until) AS back,
           coalesce(back, followed_until) - discharged::DATE AS duration
    FROM admissions
    WHERE discharged::DATE <= followed_until
    GROUP BY patient, discharged, followed_until
),
days AS (SELECT duration AS day, count(*) AS num_readmitted FROM followed WHERE back IS NOT NULL GROUP BY ALL),
risks AS (SELECT *, (SELECT count(*) FROM followed WHERE duration >= day) AS at_risk FROM days)
SELECT day, at_risk, num_readmitted, product(1 - num_readmitted / at_risk) OVER (ORDER BY day) AS not_readmitted
FROM risks

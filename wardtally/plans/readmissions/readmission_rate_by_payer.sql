WITH admissions AS (SELECT DISTINCT * FROM encounters WHERE regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)')),
discharges AS (
    SELECT *, EXISTS (
        SELECT 1
        FROM admissions other
        WHERE other.patient = stay.patient AND other.id <> stay.id
          AND other.start BETWEEN stay.stop AND stay.stop + INTERVAL 30 DAY
    ) AS readmitted
    FROM admissions stay
    WHERE patient IS NOT NULL AND stop IS NOT NULL
),
counted AS (
    SELECT name, readmitted, avg(readmitted::INTEGER) OVER (PARTITION BY description) AS usual_rate
    FROM discharges JOIN (SELECT DISTINCT id AS payer, name FROM payers) USING (payer)
)
SELECT name, count(*) AS total_discharged, count(*) FILTER (readmitted) AS total_readmitted,
       round(10000 * total_readmitted / total_discharged) / 100 AS readmission_rate,
       sum(usual_rate) AS expected_readmitted
FROM counted
GROUP BY name

WITH seen AS (
    SELECT DISTINCT patient, year(start) AS year, year(min(start) OVER (PARTITION BY patient)) AS cohort_year
    FROM encounters
    WHERE patient IS NOT NULL AND start IS NOT NULL
),
cohorts AS (SELECT cohort_year, count(DISTINCT patient) AS cohort_size FROM seen GROUP BY ALL)
SELECT cohort_year, year, count(*) AS num_patient, cohort_size,
       round(10000 * count(*) / cohort_size) / 100 AS retention_percent
FROM seen JOIN cohorts USING (cohort_year)
GROUP BY cohort_year, year, cohort_size

SELECT year(start) AS year, count(DISTINCT patient) AS num_patient
FROM encounters
GROUP BY ALL
ORDER BY year NULLS FIRST

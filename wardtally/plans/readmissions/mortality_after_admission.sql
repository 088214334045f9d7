SELECT description, count(DISTINCT encounters.id) AS num_admission,
       count(DISTINCT encounters.id) FILTER (deathdate - start::DATE BETWEEN 0 AND 30) AS num_died,
       round(10000 * num_died / num_admission) / 100 AS mortality_rate
FROM encounters JOIN patients ON patients.id = patient
WHERE regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)') AND start IS NOT NULL
GROUP BY description

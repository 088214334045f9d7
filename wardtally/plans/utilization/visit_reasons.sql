SELECT description, count(patient) AS num_patient
FROM encounters
GROUP BY ALL
ORDER BY num_patient DESC, description NULLS FIRST

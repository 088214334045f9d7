SELECT count(DISTINCT patient) AS num_patient
FROM encounters

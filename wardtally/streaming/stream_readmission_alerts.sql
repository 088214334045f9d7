WITH admissions AS (SELECT * FROM encounters WHERE regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)'))
SELECT stay.id, stay.patient, stay.start AS readmission_date, max(other.stop) AS discharge_date
FROM admissions stay
JOIN admissions other ON other.patient = stay.patient AND other.id <> stay.id
WHERE other.stop BETWEEN stay.start - INTERVAL 30 DAY AND stay.start
GROUP BY ALL

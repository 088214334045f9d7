WITH admissions AS (SELECT DISTINCT * FROM encounters WHERE regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)'))
SELECT stay.id, stay.patient, stay.stop AS discharge_date, min(other.start) AS next_admission,
       date_sub('hour', stay.stop, next_admission) AS hours_to_next,
       coalesce(next_admission <= stay.stop + INTERVAL 30 DAY, false) AS readmitted
FROM admissions stay
LEFT JOIN admissions other ON other.patient = stay.patient AND other.id <> stay.id AND other.start >= stay.stop
WHERE stay.patient IS NOT NULL AND stay.stop IS NOT NULL
GROUP BY stay.id, stay.patient, stay.stop

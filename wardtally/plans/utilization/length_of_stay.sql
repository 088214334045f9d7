WITH visits AS (
    SELECT date_sub('hour', start, stop) AS hours,
           if(regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)'), hours, NULL) AS admitted,
           if(NOT regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)'), hours, NULL) AS other
    FROM encounters
)
SELECT round(100 * sum(hours) / count(hours)) / 100 AS avg_duration,
       round(100 * sum(admitted) / count(admitted)) / 100 AS avg_admitted_duration,
       round(100 * sum(other) / count(other)) / 100 AS avg_other_duration
FROM visits

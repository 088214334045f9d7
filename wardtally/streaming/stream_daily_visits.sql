SELECT start::DATE AS day, count(DISTINCT id) AS num_encounter,
       count(DISTINCT id) FILTER (regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)')) AS num_admission,
       count(DISTINCT id) FILTER (recorded_at > coalesce(stop, start) + INTERVAL 7 DAY) AS num_late
FROM encounters
WHERE start IS NOT NULL
GROUP BY ALL

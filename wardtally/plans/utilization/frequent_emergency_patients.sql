WITH visits AS (
    SELECT patient, start, count(*) OVER past_year AS recent
    FROM (SELECT DISTINCT * FROM encounters)
    WHERE patient IS NOT NULL AND start IS NOT NULL AND lower(trim(encounterclass, ' ')) = 'emergency'
    WINDOW past_year AS (PARTITION BY patient ORDER BY start RANGE INTERVAL 365 DAY PRECEDING)
)
SELECT patient, count(*) AS num_emergency, max(recent) AS peak_visits,
       min(start) FILTER (recent >= 4) AS first_reached
FROM visits
GROUP BY ALL
HAVING peak_visits >= 4

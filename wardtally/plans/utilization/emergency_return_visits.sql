WITH visits AS (
    SELECT * FROM encounters WHERE patient IS NOT NULL AND lower(trim(encounterclass, ' ')) = 'emergency'
)
SELECT date_trunc('month', visit.stop)::DATE AS month, count(DISTINCT visit.id) AS num_emergency,
       count(DISTINCT visit.id) FILTER (back.id IS NOT NULL) AS num_returned,
       round(10000 * num_returned / num_emergency) / 100 AS return_rate
FROM visits visit
LEFT JOIN visits back ON back.patient = visit.patient AND back.id <> visit.id
      AND back.start BETWEEN visit.stop AND visit.stop + INTERVAL 72 HOUR
WHERE visit.stop IS NOT NULL
GROUP BY month

WITH stays AS (
    SELECT DISTINCT id, start, stop
    FROM encounters
    WHERE regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)') AND stop >= start
),
days AS (
    SELECT unnest(generate_series(min(start)::DATE, max(stop)::DATE, INTERVAL 1 DAY))::DATE AS day FROM stays
),
-- Occupancy is highest either at midnight or just as a stay begins.
moments AS (SELECT day::TIMESTAMP AS moment FROM days UNION SELECT start FROM stays),
occupancy AS (
    SELECT moment, count(id) AS beds
    FROM moments LEFT JOIN stays ON start <= moment AND moment < stop
    GROUP BY ALL
)
SELECT day,
       (SELECT count(*) FROM stays WHERE start::DATE = day) AS admitted,
       (SELECT count(*) FROM stays WHERE stop::DATE = day) AS discharged,
       (SELECT count(*) FROM stays WHERE start::DATE <= day AND stop::DATE > day) AS census,
       (SELECT max(beds) FROM occupancy WHERE moment::DATE = day) AS peak
FROM days

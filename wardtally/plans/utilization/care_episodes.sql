WITH stays AS (
    SELECT *, max(stop) OVER earlier AS latest_stop
    FROM (SELECT DISTINCT * FROM encounters)
    WHERE regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)') AND patient IS NOT NULL AND stop >= start
    WINDOW earlier AS (PARTITION BY patient ORDER BY start, id ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
),
numbered AS (
    SELECT *, count(*) FILTER (start > latest_stop + INTERVAL 30 DAY) OVER history AS episode
    FROM stays
    WINDOW history AS (PARTITION BY patient ORDER BY start, id)
)
SELECT patient, min(start) AS episode_start, max(stop) AS episode_stop, count(*) AS num_admission,
       sum(total_claim_cost)::DOUBLE AS cost
FROM numbered
GROUP BY patient, episode

SELECT id, lag(id) OVER alike AS earlier_id, patient, total_claim_cost,
       date_sub('second', lag(start) OVER alike, start) AS seconds_apart
FROM (SELECT DISTINCT * FROM encounters)
WHERE patient IS NOT NULL AND description IS NOT NULL AND start IS NOT NULL AND total_claim_cost > 0
WINDOW alike AS (PARTITION BY patient, description, total_claim_cost ORDER BY start, id)
QUALIFY start <= lag(start) OVER alike + INTERVAL 24 HOUR

WITH steps AS (
    SELECT encounterclass AS from_class, lead(encounterclass) OVER history AS to_class,
           epoch_us(lead(start) OVER history) - epoch_us(start) AS micros
    FROM (SELECT DISTINCT * FROM encounters WHERE patient IS NOT NULL AND start IS NOT NULL)
    WINDOW history AS (PARTITION BY patient ORDER BY start, id)
)
SELECT from_class, to_class, count(*) AS num_transition,
       count(*) / sum(count(*)) OVER (PARTITION BY from_class) AS share,
       avg(micros) / 86400000000 AS avg_days
FROM steps
WHERE micros IS NOT NULL
GROUP BY from_class, to_class

WITH kinds AS (
    SELECT year(start) AS year, regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)') AS is_admission, count(*) AS n,
           list_sort(list(date_sub('hour', start, stop))) AS hours
    FROM encounters
    WHERE start IS NOT NULL AND stop IS NOT NULL
    GROUP BY ALL
)
SELECT year, is_admission, n AS num_encounter, hours[(50 * n + 99) // 100] AS p50_hours,
       hours[(90 * n + 99) // 100] AS p90_hours, hours[(99 * n + 99) // 100] AS p99_hours, hours[n] AS max_hours
FROM kinds

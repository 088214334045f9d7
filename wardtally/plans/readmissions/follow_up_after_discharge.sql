WITH visits AS (
    SELECT DISTINCT *, coalesce(regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)'), false) AS admitted
    FROM encounters
    WHERE patient IS NOT NULL
),
routine AS (
    SELECT patient, start
    FROM visits
    WHERE NOT admitted AND regexp_full_match(encounterclass, '[a-zA-Z ]*')
      AND lower(trim(encounterclass)) IN ('ambulatory', 'outpatient', 'wellness')
),
discharges AS (
    SELECT stay.stop, routine.start AS seen
    FROM visits stay ASOF LEFT JOIN routine ON routine.patient = stay.patient AND stay.stop < routine.start
    WHERE admitted AND stay.stop IS NOT NULL
)
SELECT date_trunc('month', stop)::DATE AS month, count(*) AS total_discharged,
       count(*) FILTER (seen <= stop + INTERVAL 7 DAY) AS followed_7,
       count(*) FILTER (seen <= stop + INTERVAL 14 DAY) AS followed_14,
       count(*) FILTER (seen <= stop + INTERVAL 30 DAY) AS followed_30
FROM discharges
GROUP BY ALL

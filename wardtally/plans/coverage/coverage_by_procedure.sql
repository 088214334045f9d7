SELECT done.description,
       nullif(count(*) FILTER (payer_coverage = 0), 0) AS non_coverage,
       nullif(count(*) FILTER (payer_coverage > 0), 0) AS coverage,
       round(100 * coverage / (coverage + non_coverage)) / 100 AS cover_percent
FROM visit_procedures done JOIN encounters ON encounters.id = done.encounter
GROUP BY done.description
ORDER BY cover_percent DESC, done.description NULLS FIRST

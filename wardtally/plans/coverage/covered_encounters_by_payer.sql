SELECT name, count(*) AS total_encounter,
       count(name) FILTER (payer_coverage > 0) AS covered_encounter,
       round(10000 * covered_encounter / total_encounter) / 100 AS "percent"
FROM encounters JOIN payers ON payers.id = payer
GROUP BY name
ORDER BY "percent" DESC, name NULLS FIRST

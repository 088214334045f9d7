SELECT count(*) FILTER (payer_coverage = 0) AS non_coverage,
       count(*) FILTER (payer_coverage > 0) AS coverage,
       round(100 * coverage / nullif(coverage + non_coverage, 0)) / 100 AS cover_percent
FROM encounters

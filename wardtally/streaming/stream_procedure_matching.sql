SELECT done.description, count(visits.id) AS num_matched, count(*) - num_matched AS num_unmatched,
       count(*) FILTER (payer_coverage > 0) AS num_covered
FROM visit_procedures done
LEFT JOIN (SELECT DISTINCT * FROM encounters) visits
       ON visits.id = done.encounter
      AND visits.recorded_at BETWEEN done.recorded_at - INTERVAL 30 DAY AND done.recorded_at + INTERVAL 30 DAY
GROUP BY done.description

WITH done AS (SELECT encounter AS id, count(*) AS procedures FROM visit_procedures GROUP BY ALL),
visits AS (
    SELECT *, row_number() OVER (PARTITION BY patient ORDER BY start NULLS FIRST, id) AS nth
    FROM (SELECT DISTINCT * FROM encounters)
    LEFT JOIN (SELECT DISTINCT id AS payer, name FROM payers) USING (payer)
    LEFT JOIN done USING (id)
)
SELECT patient, coalesce((nth - 1) // 100 + 1, 1) AS page, arg_min(id, nth) AS first_visit,
       arg_max(id, nth) AS last_visit, count(id) AS num_encounter, count(DISTINCT name) AS num_payer,
       coalesce(sum(procedures), 0)::BIGINT AS num_procedure, coalesce(sum(total_claim_cost), 0)::DOUBLE AS cost
FROM (SELECT DISTINCT id AS patient FROM patients) LEFT JOIN visits USING (patient)
GROUP BY ALL

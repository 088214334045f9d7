WITH done AS (
    SELECT encounter AS id, description, count(*) OVER (PARTITION BY encounter) AS parts FROM visit_procedures
),
visits AS (SELECT DISTINCT id, patient, total_claim_cost, payer_coverage FROM encounters)
SELECT description, count(*) AS num_procedure, count(DISTINCT patient) AS num_patient,
       sum(total_claim_cost / parts) AS cost, sum(payer_coverage / parts) AS coverage
FROM done JOIN visits USING (id)
GROUP BY ALL

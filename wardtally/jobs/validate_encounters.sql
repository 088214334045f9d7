SELECT visits.id, copies,
       concat_ws(',',
           if(start IS NULL, 'no_start', NULL),
           if(stop < start, 'stop_before_start', NULL),
           if(people.id IS NULL, 'unknown_patient', NULL),
           if(payer IN (SELECT id FROM payers), NULL, 'unknown_payer'),
           if(start::DATE < birthdate, 'before_birth', NULL),
           if(start::DATE > deathdate, 'after_death', NULL),
           if(total_claim_cost IS NULL OR payer_coverage IS NULL, 'no_amount', NULL),
           if(least(total_claim_cost, payer_coverage) < 0, 'negative_amount', NULL),
           if(payer_coverage > total_claim_cost, 'over_covered', NULL)
       ) AS reasons
FROM (SELECT *, count(*) AS copies FROM encounters GROUP BY ALL) visits
LEFT JOIN (SELECT DISTINCT * FROM patients) people ON people.id = patient
WHERE reasons <> ''

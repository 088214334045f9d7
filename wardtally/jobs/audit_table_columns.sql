WITH cells AS (
    SELECT 'encounters' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM encounters) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'patients', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM patients) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payers', * FROM payers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (id, name))
    UNION ALL
    SELECT 'visit_procedures', column_name, cell
    FROM visit_procedures UNPIVOT INCLUDE NULLS (cell FOR column_name IN (encounter, description))
),
audited AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('encounters', ['id', 'start', 'stop', 'patient', 'payer', 'encounterclass', 'description',
                        'total_claim_cost', 'payer_coverage']),
        ('patients', ['id', 'birthdate', 'deathdate', 'first', 'last', 'race', 'gender']),
        ('payers', ['id', 'name']),
        ('visit_procedures', ['encounter', 'description'])
    ) AS declared(table_name, names)
)
SELECT table_name, column_name, count(cells.table_name) AS num_rows,
       num_rows - count(cell) AS num_null, count(DISTINCT cell) AS num_distinct,
       CASE column_name
           WHEN 'patient' THEN (SELECT count(patient) FROM encounters ANTI JOIN patients ON patients.id = patient)
           WHEN 'payer' THEN (SELECT count(payer) FROM encounters ANTI JOIN payers ON payers.id = payer)
           WHEN 'encounter' THEN (SELECT count(encounter) FROM visit_procedures ANTI JOIN encounters ON id = encounter)
       END AS num_orphan
FROM audited LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name

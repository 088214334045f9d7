WITH RECURSIVE done AS (
    SELECT DISTINCT encounter, description
    FROM visit_procedures
    WHERE encounter IS NOT NULL AND description IS NOT NULL
),
baskets AS (SELECT count(DISTINCT encounter) AS n FROM done),
-- Every frequent set with each visit that has it, grown by one later description at a time.
found AS (
    SELECT DISTINCT encounter, []::VARCHAR[] AS items FROM done
    UNION ALL
    SELECT encounter, list_append(items, description)
    FROM found JOIN done USING (encounter)
    WHERE len(items) = 0 OR description > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, description) >= (SELECT greatest(n / 1000, 5) FROM baskets)
)
SELECT array_to_string(items, ' | ') AS bundle, len(items) AS num_procedure, count(*) AS num_encounter,
       count(*) / (SELECT n FROM baskets) AS support
FROM found
WHERE len(items) > 1
GROUP BY items

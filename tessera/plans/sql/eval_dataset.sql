-- Numbered question rows per dataset.
WITH c AS (SELECT DISTINCT ON (case_key) * FROM eval_cases WHERE inputs IS NOT NULL)
SELECT case_key, dataset,
       CAST(row_number() OVER (PARTITION BY dataset ORDER BY created_at, case_key) AS INTEGER) AS case_id,
       inputs.query AS query, tags[1] AS kind
FROM c

-- Workload and label hygiene per reviewer.
WITH s AS (SELECT name, options FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC) AS r
                                      FROM label_schemas) WHERE r = 1),
l AS (SELECT DISTINCT ON (assessment_id) a.*, coalesce(list_contains(s.options, a.value), false) AS valid
      FROM assessments a JOIN s USING (name) WHERE a.source_type = 'HUMAN'),
r AS (SELECT assessor, count(*) AS revised FROM (SELECT assessor, trace_id, name FROM l GROUP BY 1, 2, 3 HAVING count(*) > 1)
      GROUP BY assessor)
SELECT l.assessor, CAST(count(*) AS BIGINT) AS labels, CAST(count(DISTINCT trace_id) AS BIGINT) AS traces,
       CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS invalid, CAST(coalesce(max(r.revised), 0) AS BIGINT) AS revised,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM l LEFT JOIN r USING (assessor) GROUP BY l.assessor

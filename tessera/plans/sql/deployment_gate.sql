-- Gate per judged trace over the latest verdict of each hard requirement.
WITH v AS (SELECT DISTINCT ON (assessment_id) * FROM assessments WHERE source_type = 'LLM_JUDGE'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, name
                                                   ORDER BY created_at DESC, assessment_id DESC) AS r
                     FROM v WHERE name IN ('non_empty_response', 'minimum_length', 'no_placeholders'))
      WHERE r = 1),
g AS (SELECT trace_id, count(*) AS present, count(*) FILTER (WHERE coalesce(value, '') <> 'yes') AS failed
      FROM l GROUP BY trace_id),
j AS (SELECT DISTINCT trace_id FROM v)
SELECT j.trace_id, t.run_id, CAST(3 - coalesce(g.present, 0) AS INTEGER) AS n_missing,
       CAST(coalesce(g.failed, 0) AS INTEGER) AS n_failed,
       (3 - coalesce(g.present, 0)) = 0 AND coalesce(g.failed, 0) = 0 AS gate_passed
FROM j LEFT JOIN g USING (trace_id) LEFT JOIN traces t USING (trace_id)

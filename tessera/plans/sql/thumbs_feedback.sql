-- Latest thumbs per user and trace, counted and commented per trace.
WITH f AS (SELECT DISTINCT ON (assessment_id) * FROM assessments
           WHERE source_type = 'HUMAN' AND name = 'user_feedback'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, assessor
                                                   ORDER BY created_at DESC, assessment_id DESC) AS r FROM f)
      WHERE r = 1),
g AS (SELECT trace_id, count(*) FILTER (WHERE value = 'true') AS up, count(*) FILTER (WHERE value = 'false') AS down,
             list(rationale ORDER BY created_at, assessment_id) FILTER (WHERE rationale IS NOT NULL) AS comments
      FROM l GROUP BY trace_id)
SELECT t.trace_id, CAST(coalesce(g.up, 0) AS BIGINT) AS up, CAST(coalesce(g.down, 0) AS BIGINT) AS down,
       coalesce(g.comments, []::VARCHAR[]) AS comments
FROM traces t LEFT JOIN g USING (trace_id)

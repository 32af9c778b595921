-- Answered and open questions per labeling session and trace.
WITH s AS (SELECT name, options FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC) AS r
                                      FROM label_schemas) WHERE r = 1),
l AS (SELECT DISTINCT ON (assessment_id) a.*, coalesce(list_contains(s.options, a.value), false) AS valid
      FROM assessments a JOIN s USING (name) WHERE a.source_type = 'HUMAN'),
p AS (SELECT session_id, trace_id, count(DISTINCT name) FILTER (WHERE valid) AS answered
      FROM l WHERE session_id IS NOT NULL GROUP BY 1, 2)
SELECT session_id, trace_id, CAST(answered AS INTEGER) AS answered,
       CAST((SELECT count(*) FROM s) - answered AS INTEGER) AS open,
       (SELECT count(*) FROM s) - answered = 0 AS complete
FROM p

-- Traces, mean latency, gate pass rate and thumbs per run.
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, span_id
                                 ORDER BY ingested_at DESC, (end_ms IS NOT NULL) DESC) AS r FROM spans) WHERE r = 1),
tr AS (SELECT trace_id, max(run_id) AS run_id, max(end_ms) - min(start_ms) AS latency_ms FROM s GROUP BY trace_id),
v AS (SELECT DISTINCT ON (assessment_id) * FROM assessments WHERE source_type = 'LLM_JUDGE'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, name ORDER BY created_at DESC, assessment_id DESC) AS r
                     FROM v WHERE name IN ('non_empty_response', 'minimum_length', 'no_placeholders')) WHERE r = 1),
g AS (SELECT j.trace_id, t.run_id,
             (3 - count(l.trace_id)) = 0 AND count(l.trace_id) FILTER (WHERE coalesce(l.value, '') <> 'yes') = 0 AS passed
      FROM (SELECT DISTINCT trace_id FROM v) j LEFT JOIN l USING (trace_id) LEFT JOIN traces t USING (trace_id)
      GROUP BY j.trace_id, t.run_id),
f AS (SELECT DISTINCT ON (assessment_id) * FROM assessments WHERE source_type = 'HUMAN' AND name = 'user_feedback'),
th AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, assessor ORDER BY created_at DESC, assessment_id DESC) AS r
                      FROM f) WHERE r = 1)
SELECT r.run_id,
  CAST((SELECT count(*) FROM traces t WHERE t.run_id = r.run_id) AS BIGINT) AS n_traces,
  (SELECT avg(latency_ms) FROM tr WHERE tr.run_id = r.run_id) AS avg_latency_ms,
  CAST((SELECT count(*) FROM g WHERE g.run_id = r.run_id) AS BIGINT) AS gated_traces,
  (SELECT avg(CAST(passed AS DOUBLE)) FROM g WHERE g.run_id = r.run_id) AS gate_pass_rate,
  CAST((SELECT count(*) FROM th JOIN traces t USING (trace_id) WHERE t.run_id = r.run_id AND th.value = 'true') AS BIGINT) AS thumbs_up,
  CAST((SELECT count(*) FROM th JOIN traces t USING (trace_id) WHERE t.run_id = r.run_id AND th.value = 'false') AS BIGINT) AS thumbs_down
FROM runs r

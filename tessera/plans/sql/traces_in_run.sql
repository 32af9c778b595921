-- Traces, assessed traces and distinct assessments per run.
WITH a AS (SELECT trace_id, count(DISTINCT assessment_id) AS n FROM assessments GROUP BY trace_id),
t AS (SELECT t.run_id, t.trace_id, a.n FROM traces t LEFT JOIN a USING (trace_id) WHERE t.run_id IS NOT NULL)
SELECT r.run_id, CAST(count(t.trace_id) AS BIGINT) AS n_traces,
       CAST(count(*) FILTER (WHERE t.n > 0) AS BIGINT) AS n_assessed_traces,
       CAST(coalesce(sum(t.n), 0) AS BIGINT) AS n_assessments
FROM runs r LEFT JOIN t USING (run_id) GROUP BY r.run_id

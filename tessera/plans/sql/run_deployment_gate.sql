-- Each run against every hard requirement, by the latest verdict on each judged trace.
WITH v AS (SELECT DISTINCT ON (assessment_id) * FROM assessments WHERE source_type = 'LLM_JUDGE'),
judged AS (SELECT DISTINCT t.run_id, t.trace_id FROM v JOIN traces t USING (trace_id) WHERE t.run_id IS NOT NULL),
latest AS (SELECT trace_id, name, arg_max(coalesce(value, ''), (created_at, assessment_id)) AS value FROM v GROUP BY ALL),
checks AS (SELECT j.run_id, j.trace_id, r.name, coalesce(l.value, '') = 'yes' AS met
           FROM judged j CROSS JOIN (VALUES ('non_empty_response'), ('minimum_length'), ('no_placeholders')) r(name)
           LEFT JOIN latest l ON l.trace_id = j.trace_id AND l.name = r.name),
per_run AS (SELECT run_id, count(DISTINCT trace_id) AS n, count(DISTINCT trace_id) FILTER (WHERE NOT met) AS bad,
                   list_sort(list(DISTINCT name) FILTER (WHERE NOT met)) AS blockers FROM checks GROUP BY run_id)
SELECT r.run_id, coalesce(n, 0) AS evaluated_traces, coalesce(bad, 0) AS failed_traces,
       coalesce(blockers, []) AS blockers, coalesce(n > 0 AND bad = 0, false) AS run_passed
FROM runs r LEFT JOIN per_run p ON p.run_id = r.run_id

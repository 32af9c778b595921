-- Model judges against reviewers' majority labels.
WITH s AS (SELECT name, options FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC) AS r
                                      FROM label_schemas) WHERE r = 1),
l AS (SELECT DISTINCT ON (assessment_id) a.*, coalesce(list_contains(s.options, a.value), false) AS valid
      FROM assessments a JOIN s USING (name) WHERE a.source_type = 'HUMAN'),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, name, assessor
                                                   ORDER BY created_at DESC, assessment_id DESC) AS r FROM l)
      WHERE r = 1 AND valid),
votes AS (SELECT c.trace_id, c.name, c.value, count(*) AS n, list_position(s.options, c.value) AS pos
          FROM c JOIN s USING (name) GROUP BY 1, 2, 3, s.options),
maj AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, name ORDER BY n DESC, pos DESC) AS r FROM votes)
        WHERE r = 1),
m(judge, name, passing) AS (VALUES ('relevance', 'quality_rating', ['Excellent', 'Good']),
  ('accuracy', 'accuracy_check', ['Accurate']), ('completeness', 'completeness_check', ['Complete', 'Mostly Complete']),
  ('tool_usage', 'tool_usage', ['Correct Tools']), ('regulatory_compliance', 'compliance_check', ['Compliant']),
  ('professional_tone', 'tone_check', ['Highly Professional', 'Professional'])),
h AS (SELECT maj.trace_id, m.judge, list_contains(m.passing, maj.value) AS hv
      FROM maj JOIN m USING (name) WHERE maj.value NOT IN ('Cannot Verify', 'Unsure')),
v AS (SELECT DISTINCT ON (assessment_id) * FROM assessments WHERE source_type = 'LLM_JUDGE'),
jl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, name ORDER BY created_at DESC, assessment_id DESC) AS r
                      FROM v) WHERE r = 1),
j AS (SELECT trace_id, name AS judge, CASE value WHEN 'yes' THEN true WHEN 'no' THEN false END AS jv FROM jl),
b AS (SELECT * FROM h JOIN j USING (trace_id, judge) WHERE jv IS NOT NULL)
SELECT m.judge, CAST(count(b.trace_id) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE b.jv AND b.hv) AS BIGINT) AS both_pass,
       CAST(count(*) FILTER (WHERE NOT b.jv AND NOT b.hv) AS BIGINT) AS both_fail,
       CAST(count(*) FILTER (WHERE b.jv AND NOT b.hv) AS BIGINT) AS judge_pass_human_fail,
       CAST(count(*) FILTER (WHERE NOT b.jv AND b.hv) AS BIGINT) AS judge_fail_human_pass,
       (count(*) FILTER (WHERE b.jv AND b.hv) + count(*) FILTER (WHERE NOT b.jv AND NOT b.hv)) / nullif(count(b.trace_id), 0) AS agreement
FROM m LEFT JOIN b USING (judge) GROUP BY m.judge

-- Pass rate per judge over the latest verdict per (trace, judge, assessor).
WITH v AS (SELECT DISTINCT ON (assessment_id) * FROM assessments WHERE source_type = 'LLM_JUDGE'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, name, assessor
                                                   ORDER BY created_at DESC, assessment_id DESC) AS r FROM v)
      WHERE r = 1)
SELECT name, CAST(count(DISTINCT trace_id) AS BIGINT) AS n_traces,
       CAST(count(*) FILTER (WHERE value = 'yes') AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE value = 'no') AS BIGINT) AS failed,
       count(*) FILTER (WHERE value = 'yes') / nullif(count(*) FILTER (WHERE value IN ('yes', 'no')), 0) AS pass_rate
FROM l GROUP BY name

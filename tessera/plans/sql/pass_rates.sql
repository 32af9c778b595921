-- Recorded model-judge pass rates per run and judge.
WITH v AS (SELECT DISTINCT ON (assessment_id) * FROM assessments WHERE source_type = 'LLM_JUDGE')
SELECT t.run_id, v.name, CAST(count(*) FILTER (WHERE v.value = 'yes') AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE v.value = 'no') AS BIGINT) AS failed,
       count(*) FILTER (WHERE v.value = 'yes') /
         nullif(count(*) FILTER (WHERE v.value IN ('yes', 'no')), 0) AS pass_rate
FROM v LEFT JOIN traces t USING (trace_id) GROUP BY t.run_id, v.name

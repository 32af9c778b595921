-- Finished, unlabeled traces that a model judge failed, most failures first.
WITH s AS (SELECT DISTINCT name FROM label_schemas),
labeled AS (SELECT DISTINCT trace_id FROM assessments a JOIN s USING (name) WHERE a.source_type = 'HUMAN'),
v AS (SELECT DISTINCT ON (assessment_id) * FROM assessments WHERE source_type = 'LLM_JUDGE'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, name ORDER BY created_at DESC, assessment_id DESC) AS r
                     FROM v) WHERE r = 1),
f AS (SELECT trace_id, count(*) AS failed_judges FROM l WHERE value = 'no' GROUP BY trace_id),
c AS (SELECT t.trace_id, CAST(f.failed_judges AS INTEGER) AS failed_judges, t.timestamp_ms
      FROM traces t JOIN f USING (trace_id)
      WHERE t.state = 'OK' AND t.trace_id NOT IN (SELECT trace_id FROM labeled))
SELECT trace_id, failed_judges, timestamp_ms,
       CAST(row_number() OVER (ORDER BY failed_judges DESC, timestamp_ms DESC, trace_id) AS BIGINT) AS priority
FROM c

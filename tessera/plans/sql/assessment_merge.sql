-- Current assessment table: latest row per (trace, source, question, assessor).
SELECT assessment_id, trace_id, source_type, name, assessor, value, rationale, session_id, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, source_type, name, assessor
                                   ORDER BY created_at DESC, assessment_id DESC) AS r
      FROM (SELECT DISTINCT ON (assessment_id) * FROM assessments))
WHERE r = 1

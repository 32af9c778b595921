-- Reviewer labels against their schema's current options.
WITH s AS (SELECT name, version, options FROM (
             SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC) AS r FROM label_schemas)
           WHERE r = 1),
l AS (SELECT DISTINCT ON (assessment_id) * FROM assessments WHERE source_type = 'HUMAN')
SELECT l.assessment_id, l.trace_id, l.name, l.assessor, l.value, CAST(s.version AS INTEGER) AS schema_version,
       coalesce(list_contains(s.options, l.value), false) AS valid
FROM l JOIN s USING (name)

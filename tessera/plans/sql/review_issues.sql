-- Issues raised by counted reviewer labels.
WITH s AS (SELECT name, options FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC) AS r
                                      FROM label_schemas) WHERE r = 1),
l AS (SELECT DISTINCT ON (assessment_id) a.*, coalesce(list_contains(s.options, a.value), false) AS valid
      FROM assessments a JOIN s USING (name) WHERE a.source_type = 'HUMAN'),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, name, assessor
                                                   ORDER BY created_at DESC, assessment_id DESC) AS r FROM l)
      WHERE r = 1 AND valid),
m(name, value, issue) AS (VALUES ('accuracy_check', 'Partially Accurate', 'hallucination'),
  ('accuracy_check', 'Inaccurate', 'hallucination'), ('completeness_check', 'Incomplete', 'missing_data'),
  ('completeness_check', 'Missing Key Info', 'missing_data'), ('compliance_check', 'Non-Compliant', 'non_compliance'),
  ('compliance_check', 'Needs Disclaimer', 'non_compliance'))
SELECT c.trace_id, m.issue, CAST(count(DISTINCT c.assessor) AS BIGINT) AS n_reviewers
FROM c JOIN m USING (name, value) GROUP BY 1, 2

-- Krippendorff's alpha of each label question, over all ordered pairs of labels.
WITH s AS (SELECT name, options FROM (
             SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC) AS r FROM label_schemas)
           WHERE r = 1),
l AS (SELECT DISTINCT ON (assessment_id) a.*, coalesce(list_contains(s.options, a.value), false) AS valid
      FROM assessments a JOIN s USING (name) WHERE a.source_type = 'HUMAN'),
c AS (SELECT *, count(*) OVER (PARTITION BY trace_id, name) AS m
      FROM (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY trace_id, name, assessor
                                                       ORDER BY created_at DESC, assessment_id DESC) = 1)
      WHERE valid QUALIFY m >= 2),
n AS (SELECT name, count(DISTINCT trace_id) AS n_traces, count(*) AS n_labels FROM c GROUP BY 1),
o AS (SELECT a.name, sum(CAST(a.value = b.value AS INT) / (a.m - 1)) AS equal
      FROM c a JOIN c b ON a.name = b.name AND a.trace_id = b.trace_id AND a.assessor <> b.assessor GROUP BY 1),
e AS (SELECT a.name, avg(CAST(a.value = b.value AS INT)) AS expected
      FROM c a JOIN c b ON a.name = b.name AND a.assessment_id <> b.assessment_id GROUP BY 1)
SELECT name, coalesce(n_traces, 0) AS n_traces, coalesce(n_labels, 0) AS n_labels, equal / n_labels AS observed, expected,
       1 - (1 - equal / n_labels) / nullif(1 - expected, 0) AS alpha
FROM s LEFT JOIN n USING (name) LEFT JOIN o USING (name) LEFT JOIN e USING (name)

-- Count and share of every current option over counted labels.
WITH s AS (SELECT name, options FROM (
             SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC) AS r FROM label_schemas)
           WHERE r = 1),
l AS (SELECT DISTINCT ON (assessment_id) a.*, coalesce(list_contains(s.options, a.value), false) AS valid
      FROM assessments a JOIN s USING (name) WHERE a.source_type = 'HUMAN'),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, name, assessor
                                                   ORDER BY created_at DESC, assessment_id DESC) AS r FROM l)
      WHERE r = 1 AND valid),
o AS (SELECT name, unnest(options) AS option FROM s),
n AS (SELECT name, value AS option, count(*) AS n FROM c GROUP BY 1, 2),
t AS (SELECT name, count(*) AS total FROM c GROUP BY 1)
SELECT o.name, o.option, CAST(coalesce(n.n, 0) AS BIGINT) AS n, coalesce(n.n, 0) / t.total AS share
FROM o LEFT JOIN n USING (name, option) LEFT JOIN t USING (name)

-- Five newest traces per experiment paired with every current label schema.
WITH s AS (SELECT name, version, options FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC) AS r
                                               FROM label_schemas) WHERE r = 1),
t AS (SELECT * FROM (SELECT experiment_id, trace_id,
                            row_number() OVER (PARTITION BY experiment_id ORDER BY timestamp_ms DESC, trace_id) AS rank
                     FROM traces) WHERE rank <= 5)
SELECT t.experiment_id, t.trace_id, CAST(t.rank AS INTEGER) AS rank, s.name AS schema_name,
       CAST(s.version AS INTEGER) AS schema_version, s.options
FROM t CROSS JOIN s

-- Tool names per trace in call order, with failed tool calls.
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id, span_id
                                 ORDER BY ingested_at DESC, (end_ms IS NOT NULL) DESC) AS r
    FROM spans) WHERE r = 1 AND span_type = 'TOOL')
SELECT trace_id, list(name ORDER BY start_ms, span_id) AS tools, CAST(count(*) AS INTEGER) AS n_tools,
       CAST(count(*) FILTER (WHERE status = 'ERROR') AS INTEGER) AS n_failed
FROM s GROUP BY trace_id

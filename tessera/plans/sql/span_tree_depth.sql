-- Depth and root of every span; broken chains and cycles give nulls.
WITH RECURSIVE s AS (
  SELECT trace_id, span_id, parent_span_id FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id, span_id ORDER BY ingested_at DESC, (end_ms IS NOT NULL) DESC) AS r
    FROM spans) WHERE r = 1),
walk(trace_id, span_id, cur, parent, depth) AS (
  SELECT trace_id, span_id, span_id, parent_span_id, 0 FROM s
  UNION ALL
  SELECT w.trace_id, w.span_id, p.span_id, p.parent_span_id, w.depth + 1
  FROM walk w JOIN s p ON p.trace_id = w.trace_id AND p.span_id = w.parent
  WHERE w.depth < 200),
roots AS (SELECT trace_id, span_id, max(depth) AS depth, arg_max(cur, depth) AS root
          FROM walk WHERE parent IS NULL GROUP BY trace_id, span_id)
SELECT s.trace_id, s.span_id, CAST(roots.depth AS INTEGER) AS depth, roots.root AS root_span_id
FROM s LEFT JOIN roots USING (trace_id, span_id)

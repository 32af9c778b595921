-- A span's covered time is cut at every start and end of its children and added up piece by piece.
WITH d AS (SELECT *, row_number() OVER (PARTITION BY trace_id, span_id ORDER BY ingested_at DESC, (end_ms IS NOT NULL) DESC) AS r FROM spans),
s AS (SELECT trace_id, span_id, parent_span_id, name, start_ms, end_ms FROM d WHERE r = 1 AND end_ms >= start_ms),
c AS (SELECT p.trace_id, p.span_id, greatest(c.start_ms, p.start_ms) AS a, least(c.end_ms, p.end_ms) AS b
      FROM s p JOIN s c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id AND c.span_id <> p.span_id),
e AS (SELECT trace_id, span_id, a AS moment FROM c WHERE b > a UNION SELECT trace_id, span_id, b FROM c WHERE b > a),
pieces AS (SELECT *, lead(moment) OVER (PARTITION BY trace_id, span_id ORDER BY moment) AS until FROM e),
covered AS (SELECT trace_id, span_id, sum(until - moment) AS ms FROM pieces p
            WHERE EXISTS (SELECT 1 FROM c WHERE c.trace_id = p.trace_id AND c.span_id = p.span_id AND c.a <= p.moment AND c.b >= p.until)
            GROUP BY ALL),
t AS (SELECT name, count(*) AS n_spans, CAST(sum(end_ms - start_ms) AS BIGINT) AS total_ms,
             CAST(sum(end_ms - start_ms - coalesce(ms, 0)) AS BIGINT) AS self_ms
      FROM s LEFT JOIN covered USING (trace_id, span_id) GROUP BY name)
SELECT *, self_ms / nullif(sum(self_ms) OVER (), 0) AS self_share FROM t

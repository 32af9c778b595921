-- The ingested span table: one row per good span, its latest arrival (ties to a finished row).
WITH g AS (SELECT * FROM spans
           WHERE NOT ((end_ms IS NOT NULL AND end_ms < start_ms)
                      OR coalesce(span_type NOT IN ('AGENT', 'CHAIN', 'CHAT_MODEL', 'TOOL'), true)))
SELECT trace_id, span_id, parent_span_id, run_id, name, span_type, start_ms, end_ms, status, model,
       input_tokens, output_tokens, inputs, outputs, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, span_id
                                   ORDER BY ingested_at DESC, (end_ms IS NOT NULL) DESC) AS r FROM g)
WHERE r = 1

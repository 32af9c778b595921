-- One summary row per trace over de-duplicated spans (latest arrival, ties to finished rows).
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id, span_id
                                 ORDER BY ingested_at DESC, (end_ms IS NOT NULL) DESC,
                                          parent_span_id DESC NULLS LAST, run_id DESC NULLS LAST,
                                          name DESC, span_type DESC, start_ms DESC, end_ms DESC NULLS LAST,
                                          status DESC, model DESC NULLS LAST, input_tokens DESC NULLS LAST,
                                          output_tokens DESC NULLS LAST, inputs DESC NULLS LAST,
                                          outputs DESC NULLS LAST) AS r
    FROM spans) WHERE r = 1),
a AS (
  SELECT trace_id, max(run_id) AS run_id, min(start_ms) AS start_ms, max(end_ms) AS end_ms,
         count(*) AS n_spans, count(*) FILTER (WHERE span_type = 'CHAT_MODEL') AS model_calls,
         count(*) FILTER (WHERE span_type = 'TOOL') AS tool_calls,
         sum(coalesce(input_tokens, 0) + coalesce(output_tokens, 0)) AS total_tokens,
         count(*) FILTER (WHERE status = 'ERROR') AS error_spans,
         count(*) FILTER (WHERE end_ms IS NULL) AS open_spans
  FROM s GROUP BY trace_id)
SELECT trace_id, run_id, start_ms, end_ms, end_ms - start_ms AS latency_ms,
       CAST(n_spans AS BIGINT) AS n_spans, CAST(model_calls AS BIGINT) AS model_calls,
       CAST(tool_calls AS BIGINT) AS tool_calls, CAST(total_tokens AS BIGINT) AS total_tokens,
       CAST(error_spans AS BIGINT) AS error_spans, CAST(open_spans AS BIGINT) AS open_spans,
       CASE WHEN error_spans > 0 THEN 'ERROR' WHEN open_spans > 0 THEN 'OPEN' ELSE 'OK' END AS status
FROM a

-- Trace count, errors, latency and tokens per run over assembled traces.
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, span_id
                                 ORDER BY ingested_at DESC, (end_ms IS NOT NULL) DESC) AS r FROM spans) WHERE r = 1),
t AS (SELECT trace_id, max(run_id) AS run_id, max(end_ms) - min(start_ms) AS latency_ms,
             sum(coalesce(input_tokens, 0) + coalesce(output_tokens, 0)) AS total_tokens,
             count(*) FILTER (WHERE status = 'ERROR') AS errors FROM s GROUP BY trace_id)
SELECT run_id, CAST(count(*) AS BIGINT) AS n_traces, CAST(count(*) FILTER (WHERE errors > 0) AS BIGINT) AS error_traces,
       avg(latency_ms) AS avg_latency_ms, quantile_cont(latency_ms, 0.5) AS p50_latency_ms,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms, CAST(sum(total_tokens) AS BIGINT) AS total_tokens
FROM t WHERE run_id IS NOT NULL GROUP BY run_id

-- Durations and errors of finished tool spans per UTC day.
WITH s AS (SELECT *, row_number() OVER (PARTITION BY trace_id, span_id ORDER BY ingested_at DESC, (end_ms IS NOT NULL) DESC) AS r FROM spans)
SELECT CAST(make_timestamp(start_ms * 1000) AS DATE) AS day, name, count(*) AS calls, count(*) FILTER (WHERE status = 'ERROR') AS errors,
       count(*) FILTER (WHERE status = 'ERROR') / count(*) AS error_rate,
       quantile_cont(CAST(end_ms - start_ms AS DOUBLE), 0.5) AS p50_ms, quantile_cont(CAST(end_ms - start_ms AS DOUBLE), 0.95) AS p95_ms
FROM s WHERE r = 1 AND span_type = 'TOOL' AND end_ms IS NOT NULL GROUP BY 1, 2

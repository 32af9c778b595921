-- Model calls and tokens per UTC day and model over de-duplicated model spans.
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id, span_id
                                 ORDER BY ingested_at DESC, (end_ms IS NOT NULL) DESC) AS r
    FROM spans) WHERE r = 1 AND span_type = 'CHAT_MODEL')
SELECT CAST(make_timestamp(start_ms * 1000) AS DATE) AS day, model, CAST(count(*) AS BIGINT) AS calls,
       CAST(sum(coalesce(input_tokens, 0)) AS BIGINT) AS input_tokens,
       CAST(sum(coalesce(output_tokens, 0)) AS BIGINT) AS output_tokens
FROM s GROUP BY 1, 2

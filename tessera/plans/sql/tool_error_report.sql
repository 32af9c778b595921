-- How recorded tool calls fared per tool name (row counts of answered lookups included).
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM messages WHERE role = 'assistant'),
e AS (SELECT conv_id, turn, msg_id, unnest(tool_calls) AS c, generate_subscripts(tool_calls, 1) AS pos FROM m),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conv_id, c.call_id ORDER BY turn, msg_id, pos) AS r FROM e)
      WHERE r = 1),
k AS (SELECT c.name AS name, c.arguments AS a,
             CASE WHEN json_valid(c.arguments) AND json_type(c.arguments) = 'OBJECT' THEN
               CASE c.name WHEN 'get_portfolio_summary' THEN
                              CASE WHEN json_type(c.arguments, '$.client_id') = 'VARCHAR' THEN json_extract_string(c.arguments, '$.client_id') END
                           WHEN 'calculate_portfolio_risk' THEN
                              CASE WHEN json_type(c.arguments, '$.client_id') = 'VARCHAR' THEN json_extract_string(c.arguments, '$.client_id') END
                           WHEN 'get_market_data' THEN
                              CASE WHEN json_type(c.arguments, '$.ticker') = 'VARCHAR' THEN json_extract_string(c.arguments, '$.ticker') END
                           WHEN 'search_earnings_reports' THEN
                              CASE WHEN json_type(c.arguments, '$.query') = 'VARCHAR' THEN json_extract_string(c.arguments, '$.query') END
               END END AS key
      FROM f),
s AS (SELECT name, key,
             CASE WHEN name IS NULL OR name NOT IN ('get_portfolio_summary', 'get_market_data', 'calculate_portfolio_risk',
                                                   'search_earnings_reports') THEN 'unknown_tool'
                  WHEN key IS NULL THEN 'bad_arguments' ELSE 'ok' END AS status FROM k),
idx AS (SELECT doc_id FROM (SELECT DISTINCT doc_id, ticker, company, report_date, indexed_doc FROM earnings_reports)
        GROUP BY doc_id HAVING count(*) = 1 AND max(coalesce(indexed_doc, '')) <> ''),
n AS (SELECT s.*, CASE WHEN status <> 'ok' THEN NULL
                       WHEN name = 'get_portfolio_summary' THEN (SELECT count(*) FROM holdings h WHERE h.client_id = s.key)
                       WHEN name = 'get_market_data' THEN (SELECT count(*) FROM market_quotes q WHERE q.ticker = s.key)
                       WHEN name = 'calculate_portfolio_risk' THEN 1
                       ELSE least(2, (SELECT count(*) FROM idx)) END AS n_rows FROM s)
SELECT name, CAST(count(*) AS BIGINT) AS calls, CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE status = 'ok' AND n_rows = 0) AS BIGINT) AS empty_results,
       CAST(count(*) FILTER (WHERE status = 'bad_arguments') AS BIGINT) AS bad_arguments,
       CAST(count(*) FILTER (WHERE status = 'unknown_tool') AS BIGINT) AS unknown_tool
FROM n GROUP BY name

-- Holdings of every client named (as a JSON string) in a portfolio tool call.
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM messages),
c AS (SELECT unnest(tool_calls) AS c FROM m),
k AS (SELECT DISTINCT CASE WHEN json_valid(c.arguments) THEN
        CASE WHEN json_type(c.arguments) = 'OBJECT' AND json_type(c.arguments, '$.client_id') = 'VARCHAR'
             THEN json_extract_string(c.arguments, '$.client_id') END END AS client_id
      FROM c WHERE c.name = 'get_portfolio_summary')
SELECT h.client_id, h.ticker, h.asset_name, CAST(h.quantity AS DOUBLE) AS quantity, h.avg_cost, h.sector, h.asset_class
FROM holdings h JOIN k ON h.client_id = k.client_id

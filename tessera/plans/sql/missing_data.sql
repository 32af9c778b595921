-- Held or requested tickers with no quote or no report.
WITH m AS (SELECT DISTINCT msg_id, tool_calls FROM messages),
c AS (SELECT unnest(tool_calls) AS c FROM m),
asked AS (
  SELECT CASE WHEN json_valid(c.arguments) THEN
           CASE WHEN json_type(c.arguments) = 'OBJECT' AND json_type(c.arguments, '$.ticker') = 'VARCHAR'
                THEN json_extract_string(c.arguments, '$.ticker') END END AS ticker
  FROM c WHERE c.name = 'get_market_data'),
t AS (SELECT ticker FROM holdings WHERE ticker IS NOT NULL UNION SELECT ticker FROM asked WHERE ticker IS NOT NULL)
SELECT ticker, 'quote' AS missing FROM t WHERE ticker NOT IN (SELECT ticker FROM market_quotes)
UNION ALL
SELECT ticker, 'report' FROM t WHERE ticker NOT IN (SELECT ticker FROM earnings_reports)

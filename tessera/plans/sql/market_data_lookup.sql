-- Quotes of every ticker named (as a JSON string) in a market-data tool call.
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM messages),
c AS (SELECT unnest(tool_calls) AS c FROM m),
k AS (SELECT DISTINCT CASE WHEN json_valid(c.arguments) THEN
        CASE WHEN json_type(c.arguments) = 'OBJECT' AND json_type(c.arguments, '$.ticker') = 'VARCHAR'
             THEN json_extract_string(c.arguments, '$.ticker') END END AS ticker
      FROM c WHERE c.name = 'get_market_data')
SELECT q.ticker, q.current_price, q.day_change_pct, q.week_change_pct, q.pe_ratio, q.dividend_yield,
       strftime(q.next_earnings_date, '%Y-%m-%d') AS next_earnings_date
FROM market_quotes q JOIN k ON q.ticker = k.ticker

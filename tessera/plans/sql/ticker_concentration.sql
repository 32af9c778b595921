-- Firm-wide exposure per ticker over priced holdings.
WITH p AS (SELECT h.client_id, h.ticker, h.quantity, h.quantity * q.current_price AS mv
           FROM holdings h JOIN market_quotes q ON h.ticker = q.ticker
           WHERE h.quantity * q.current_price IS NOT NULL),
t AS (SELECT ticker, count(DISTINCT client_id) AS holders, sum(quantity) AS total_quantity, sum(mv) AS market_value
      FROM p GROUP BY ticker)
SELECT ticker, CAST(holders AS BIGINT) AS holders, CAST(total_quantity AS BIGINT) AS total_quantity, market_value,
       market_value * 100 / nullif(sum(market_value) OVER (), 0) AS share_pct
FROM t

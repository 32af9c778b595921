-- Quarantined holdings with the first failing rule; n-1 copies of an exact repeat.
WITH k AS (SELECT DISTINCT ticker FROM market_quotes),
r AS (
  SELECT h.*, CASE WHEN h.client_id IS NULL OR h.ticker IS NULL THEN 'null_key'
                   WHEN h.quantity IS NULL THEN 'null_quantity'
                   WHEN h.quantity <= 0 THEN 'non_positive_quantity'
                   WHEN k.ticker IS NULL THEN 'unknown_ticker' END AS rule,
         row_number() OVER (PARTITION BY h.client_id, h.account_number, h.ticker, h.asset_name, h.quantity,
                            h.avg_cost, h.sector, h.asset_class) AS copy
  FROM holdings h LEFT JOIN k ON h.ticker = k.ticker)
SELECT client_id, account_number, ticker, asset_name, quantity, avg_cost, sector, asset_class,
       coalesce(rule, 'repeated_row') AS reason
FROM r WHERE rule IS NOT NULL OR copy > 1

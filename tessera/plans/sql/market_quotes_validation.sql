-- Quote rows breaking the snapshot's expectations, counted per ticker and reason.
WITH c AS (SELECT ticker, count(*) AS n FROM market_quotes GROUP BY ticker),
r AS (
  SELECT q.ticker, 'duplicate_ticker' AS reason FROM market_quotes q JOIN c USING (ticker) WHERE c.n > 1
  UNION ALL SELECT ticker, 'null_beta' FROM market_quotes WHERE beta IS NULL
  UNION ALL SELECT ticker, 'non_positive_price' FROM market_quotes WHERE current_price IS NULL OR current_price <= 0)
SELECT ticker, reason, CAST(count(*) AS BIGINT) AS n_rows FROM r GROUP BY ticker, reason

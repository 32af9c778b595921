-- Weight of each sector bucket per client.
WITH p AS (SELECT h.client_id, h.sector, h.quantity * q.current_price AS mv
           FROM holdings h LEFT JOIN market_quotes q ON h.ticker = q.ticker),
b AS (SELECT client_id, sector, count(*) AS n_positions, coalesce(sum(mv), 0.0) AS market_value
      FROM p GROUP BY client_id, sector)
SELECT client_id, sector, CAST(n_positions AS BIGINT) AS n_positions, market_value,
       market_value * 100 / nullif(sum(market_value) OVER (PARTITION BY client_id), 0) AS pct
FROM b

-- Every holding beside its quote's beta and price; value = quantity * price.
SELECT h.client_id, h.account_number, h.ticker, h.asset_name, h.quantity, h.avg_cost,
       h.sector, h.asset_class, q.beta, q.current_price, h.quantity * q.current_price AS market_value
FROM holdings h LEFT JOIN market_quotes q ON h.ticker = q.ticker

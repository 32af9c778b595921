-- Three largest holdings per client by market value.
SELECT client_id, CAST(rnk AS INTEGER) AS rank, ticker, quantity, current_price, market_value FROM (
  SELECT h.client_id, h.ticker, h.quantity, q.current_price, h.quantity * q.current_price AS market_value,
         row_number() OVER (PARTITION BY h.client_id ORDER BY h.quantity * q.current_price DESC NULLS LAST,
                            h.ticker ASC NULLS LAST, h.account_number ASC NULLS LAST, h.quantity DESC NULLS LAST) AS rnk
  FROM holdings h LEFT JOIN market_quotes q ON h.ticker = q.ticker) s
WHERE rnk <= 3

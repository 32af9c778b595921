-- Risk figures, top three tickers and newest held report date per client.
WITH p AS (
  SELECT h.client_id, h.sector, h.asset_class, q.beta,
         CAST(h.quantity AS DECIMAL(12,0)) * CAST(q.current_price AS DECIMAL(24,8)) AS v
  FROM holdings h LEFT JOIN market_quotes q ON h.ticker = q.ticker
), a AS (
  SELECT client_id, count(*) AS n,
         CAST(sum(v) * 100000000 AS HUGEINT) AS t,
         CAST(coalesce(sum(CASE WHEN asset_class = 'Equity' THEN v END), 0) * 100000000 AS HUGEINT) AS e,
         CAST(coalesce(sum(CASE WHEN sector = 'Technology' THEN v END), 0) * 100000000 AS HUGEINT) AS k,
         CAST(sum(coalesce(CAST(beta AS DECIMAL(20,10)), 1)) * 10000000000 AS HUGEINT) AS b
  FROM p GROUP BY client_id
), risk AS (
SELECT client_id, CAST(n AS INTEGER) AS total_positions,
  CASE WHEN t <> 0 THEN sign(e) * sign(t) * ((20000 * abs(e) + abs(t)) // (2 * abs(t))) / 100.0 END AS equity_exposure_pct,
  CASE WHEN t <> 0 THEN sign(k) * sign(t) * ((20000 * abs(k) + abs(t)) // (2 * abs(t))) / 100.0 END AS tech_concentration_pct,
  sign(b) * ((200 * abs(b) + n * 10000000000) // (2 * n * 10000000000)) / 100.0 AS avg_beta,
  CASE WHEN (t > 0 AND 100 * k > 40 * t) OR (t < 0 AND 100 * k < 40 * t) OR b > 13 * n * 1000000000 THEN 'High'
       WHEN (t > 0 AND 100 * k > 25 * t) OR (t < 0 AND 100 * k < 25 * t) OR b > 11 * n * 1000000000 THEN 'Moderate'
       ELSE 'Low' END AS risk_level
FROM a),
top AS (SELECT client_id, list(ticker ORDER BY rnk) AS top_tickers FROM (
  SELECT h.client_id, h.ticker,
         row_number() OVER (PARTITION BY h.client_id ORDER BY h.quantity * q.current_price DESC NULLS LAST,
                            h.ticker ASC NULLS LAST, h.account_number ASC NULLS LAST, h.quantity DESC NULLS LAST) AS rnk
  FROM holdings h LEFT JOIN market_quotes q ON h.ticker = q.ticker) WHERE rnk <= 3 GROUP BY client_id),
rep AS (SELECT h.client_id, max(e.report_date) AS latest_report_date
        FROM (SELECT DISTINCT client_id, ticker FROM holdings) h JOIN earnings_reports e ON h.ticker = e.ticker
        GROUP BY h.client_id)
SELECT risk.client_id, risk.risk_level, risk.total_positions, risk.avg_beta, top.top_tickers, rep.latest_report_date
FROM risk LEFT JOIN top USING (client_id) LEFT JOIN rep USING (client_id)

-- One risk row per client named in a risk tool call; clients without holdings get the zero row.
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
m AS (SELECT DISTINCT ON (msg_id) * FROM messages),
c AS (SELECT unnest(tool_calls) AS c FROM m),
keys AS (SELECT DISTINCT CASE WHEN json_valid(c.arguments) THEN
        CASE WHEN json_type(c.arguments) = 'OBJECT' AND json_type(c.arguments, '$.client_id') = 'VARCHAR'
             THEN json_extract_string(c.arguments, '$.client_id') END END AS client_id
      FROM c WHERE c.name = 'calculate_portfolio_risk')
SELECT keys.client_id, CAST(coalesce(risk.total_positions, 0) AS INTEGER) AS total_positions,
       risk.equity_exposure_pct, risk.tech_concentration_pct, risk.avg_beta,
       coalesce(risk.risk_level, 'Low') AS risk_level
FROM keys LEFT JOIN risk USING (client_id) WHERE keys.client_id IS NOT NULL

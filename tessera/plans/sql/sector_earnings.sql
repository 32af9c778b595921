-- Technology holdings beside the client's risk level and the ticker's latest report.
WITH p AS (SELECT h.client_id, h.ticker, h.sector, h.asset_class, q.beta,
                  CAST(h.quantity AS DECIMAL(12,0)) * CAST(q.current_price AS DECIMAL(24,8)) AS v,
                  h.quantity * q.current_price AS market_value
           FROM holdings h LEFT JOIN market_quotes q ON h.ticker = q.ticker),
a AS (SELECT client_id, count(*) AS n,
             CAST(sum(v) * 100000000 AS HUGEINT) AS t,
             CAST(coalesce(sum(CASE WHEN sector = 'Technology' THEN v END), 0) * 100000000 AS HUGEINT) AS k,
             CAST(sum(coalesce(CAST(beta AS DECIMAL(20,10)), 1)) * 10000000000 AS HUGEINT) AS b
      FROM p GROUP BY client_id),
r AS (SELECT client_id,
        CASE WHEN (t > 0 AND 100 * k > 40 * t) OR (t < 0 AND 100 * k < 40 * t) OR b > 13 * n * 1000000000 THEN 'High'
             WHEN (t > 0 AND 100 * k > 25 * t) OR (t < 0 AND 100 * k < 25 * t) OR b > 11 * n * 1000000000 THEN 'Moderate'
             ELSE 'Low' END AS risk_level FROM a),
e AS (SELECT ticker, doc_id, report_date FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY report_date DESC, doc_id, indexed_doc NULLS LAST) AS rn
        FROM earnings_reports) WHERE rn = 1)
SELECT p.client_id, p.ticker, p.market_value, r.risk_level, e.doc_id, e.report_date
FROM p JOIN r USING (client_id) LEFT JOIN e ON p.ticker = e.ticker
WHERE p.sector = 'Technology'

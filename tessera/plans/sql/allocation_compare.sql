-- Sector weights of client pairs asked to be compared.
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM messages WHERE role = 'assistant'),
ids AS (SELECT list_transform(
                list_filter(tool_calls, lambda c: c.name = 'get_portfolio_summary' AND
                  CASE WHEN json_valid(c.arguments) THEN json_type(c.arguments) = 'OBJECT'
                       AND coalesce(json_type(c.arguments, '$.client_id') = 'VARCHAR', false) ELSE false END),
                lambda c: json_extract_string(c.arguments, '$.client_id')) AS ids FROM m),
pairs AS (SELECT DISTINCT ids[1] AS client_a, ids[2] AS client_b FROM ids WHERE len(ids) >= 2 AND ids[1] <> ids[2]),
p AS (SELECT h.client_id, h.sector, h.quantity * q.current_price AS mv FROM holdings h LEFT JOIN market_quotes q ON h.ticker = q.ticker),
b AS (SELECT client_id, sector, coalesce(sum(mv), 0.0) AS v FROM p GROUP BY client_id, sector),
t AS (SELECT client_id, sum(v) AS total FROM b GROUP BY client_id),
alloc AS (SELECT b.client_id, b.sector, b.v * 100 / nullif(t.total, 0) AS pct, t.total FROM b JOIN t USING (client_id)),
buckets AS (SELECT DISTINCT pairs.client_a, pairs.client_b, alloc.sector FROM pairs JOIN alloc
            ON alloc.client_id = pairs.client_a OR alloc.client_id = pairs.client_b),
sides AS (SELECT bk.*,
  (SELECT max(total) FROM t WHERE t.client_id = bk.client_a) AS ta,
  (SELECT max(total) FROM t WHERE t.client_id = bk.client_b) AS tb,
  (SELECT max(pct) FROM alloc WHERE alloc.client_id = bk.client_a AND alloc.sector IS NOT DISTINCT FROM bk.sector) AS pa,
  (SELECT max(pct) FROM alloc WHERE alloc.client_id = bk.client_b AND alloc.sector IS NOT DISTINCT FROM bk.sector) AS pb
  FROM buckets bk)
SELECT client_a, client_b, sector,
       CASE WHEN ta IS NULL OR ta = 0 THEN NULL ELSE coalesce(pa, 0.0) END AS pct_a,
       CASE WHEN tb IS NULL OR tb = 0 THEN NULL ELSE coalesce(pb, 0.0) END AS pct_b,
       (CASE WHEN ta IS NULL OR ta = 0 THEN NULL ELSE coalesce(pa, 0.0) END)
       - (CASE WHEN tb IS NULL OR tb = 0 THEN NULL ELSE coalesce(pb, 0.0) END) AS diff
FROM sides

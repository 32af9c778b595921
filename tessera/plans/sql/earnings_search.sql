-- Exact top-two reports per question by token-count cosine.
WITH q AS (SELECT case_key, inputs.query AS query FROM (SELECT DISTINCT ON (case_key) * FROM eval_cases)
           WHERE inputs.query IS NOT NULL AND NOT regexp_full_match(inputs.query, '[\s\p{Z}]*')),
d AS (SELECT doc_id, indexed_doc FROM (SELECT DISTINCT doc_id, ticker, company, report_date, indexed_doc FROM earnings_reports)
      WHERE doc_id IN (SELECT doc_id FROM (SELECT DISTINCT doc_id, ticker, company, report_date, indexed_doc FROM earnings_reports)
                       GROUP BY doc_id HAVING count(*) = 1)
        AND indexed_doc IS NOT NULL AND indexed_doc <> ''),
qt AS (SELECT case_key, t AS token, count(*) AS tf FROM (SELECT case_key, unnest(regexp_extract_all(lower(query), '[\p{L}\p{N}]+')) AS t FROM q) GROUP BY 1, 2),
dt AS (SELECT doc_id, t AS token, count(*) AS tf FROM (SELECT doc_id, unnest(regexp_extract_all(lower(indexed_doc), '[\p{L}\p{N}]+')) AS t FROM d) GROUP BY 1, 2),
qn AS (SELECT case_key, sum(tf * tf) AS n2 FROM qt GROUP BY 1),
dn AS (SELECT doc_id, sum(tf * tf) AS n2 FROM dt GROUP BY 1),
dots AS (SELECT qt.case_key, dt.doc_id, sum(qt.tf * dt.tf) AS dot FROM qt JOIN dt USING (token) GROUP BY 1, 2),
scored AS (SELECT q.case_key, d.doc_id,
                  coalesce(CAST(dots.dot AS DOUBLE) / sqrt(CAST(qn.n2 AS DOUBLE) * CAST(dn.n2 AS DOUBLE)), 0.0) AS score,
                  coalesce(CAST(dots.dot AS HUGEINT) * CAST(dots.dot AS HUGEINT) * 1000000000000000000 // CAST(dn.n2 AS HUGEINT), 0) AS exact
           FROM q CROSS JOIN d LEFT JOIN dots ON dots.case_key = q.case_key AND dots.doc_id = d.doc_id
           LEFT JOIN qn ON qn.case_key = q.case_key LEFT JOIN dn ON dn.doc_id = d.doc_id)
SELECT case_key, CAST(r AS INTEGER) AS rank, doc_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY case_key ORDER BY exact DESC, doc_id) AS r FROM scored)
WHERE r <= 2

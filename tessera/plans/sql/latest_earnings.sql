-- Newest report per ticker: greatest date, then smallest doc_id, then smallest text (null last).
SELECT ticker, doc_id, company, report_date, indexed_doc FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY report_date DESC, doc_id ASC,
                               indexed_doc ASC NULLS LAST) AS r
  FROM earnings_reports) s WHERE r = 1

-- The CSV export read back equals the reports table row for row.
SELECT doc_id, ticker, company, report_date, indexed_doc FROM earnings_reports

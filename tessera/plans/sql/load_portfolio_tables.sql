-- Row counts of the three typed tables equal their inputs.
SELECT 'holdings' AS table_name, CAST(count(*) AS BIGINT) AS cnt FROM holdings
UNION ALL SELECT 'market_quotes', CAST(count(*) AS BIGINT) FROM market_quotes
UNION ALL SELECT 'earnings_reports', CAST(count(*) AS BIGINT) FROM earnings_reports

"""The holdings, quote and risk lookups as SQL table functions.

Registers three temporary functions over the session's ``holdings`` and
``market_quotes`` views, each with declared result columns, so the lookups the
assistant calls can be used from SQL. Many keys are answered in one query with
``FROM keys, LATERAL f(key)``; Catalyst decorrelates the lateral call into a
join and one grouped aggregate, so it scales like the DataFrame version. The
risk function has no GROUP BY, so an unknown client still gets its one row of
zeros and nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.portfolio_jobs import _tables

HOLDINGS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION client_holdings(p_client_id STRING)
RETURNS TABLE (client_id STRING, ticker STRING, asset_name STRING, quantity DOUBLE,
               avg_cost DOUBLE, sector STRING, asset_class STRING)
RETURN SELECT h.client_id, h.ticker, h.asset_name, CAST(h.quantity AS DOUBLE), h.avg_cost,
              h.sector, h.asset_class
       FROM holdings h WHERE h.client_id = client_holdings.p_client_id
"""

QUOTE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION ticker_quote(p_ticker STRING)
RETURNS TABLE (ticker STRING, current_price DOUBLE, day_change_pct DOUBLE,
               week_change_pct DOUBLE, pe_ratio DOUBLE, dividend_yield DOUBLE,
               next_earnings_date STRING)
RETURN SELECT q.ticker, q.current_price, q.day_change_pct, q.week_change_pct, q.pe_ratio,
              q.dividend_yield, date_format(q.next_earnings_date, 'yyyy-MM-dd')
       FROM market_quotes q WHERE q.ticker = ticker_quote.p_ticker
"""

RISK_BODY = """
  WITH priced AS (
    SELECT h.sector, h.asset_class, q.beta,
           CAST(h.quantity AS DECIMAL(12,0)) * CAST(q.current_price AS DECIMAL(24,8)) AS v
    FROM {schema}holdings h LEFT JOIN {schema}market_quotes q ON h.ticker = q.ticker
    WHERE h.client_id = {key}),
  sums AS (
    SELECT CAST(count(*) AS INT) AS n,
           CAST(sum(v) AS DECIMAL(28,8)) AS t,
           CAST(coalesce(sum(CASE WHEN asset_class = 'Equity' THEN v END), 0) AS DECIMAL(28,8)) AS e,
           CAST(coalesce(sum(CASE WHEN sector = 'Technology' THEN v END), 0) AS DECIMAL(28,8)) AS k,
           sum(coalesce(CAST(beta AS DECIMAL(20,10)), CAST(1 AS DECIMAL(20,10)))) AS b
    FROM priced)
  SELECT {result}n,
         CAST(round(CAST(e / nullif(t, 0) AS DECIMAL(30,10)) * CAST(100 AS DECIMAL(3,0)), 2) AS DOUBLE),
         CAST(round(CAST(k / nullif(t, 0) AS DECIMAL(30,10)) * CAST(100 AS DECIMAL(3,0)), 2) AS DOUBLE),
         CAST(round(b / nullif(n, 0), 2) AS DOUBLE),
         CASE WHEN (t > 0 AND k * CAST(100 AS DECIMAL(3,0)) > t * CAST(40 AS DECIMAL(3,0)))
                OR (t < 0 AND k * CAST(100 AS DECIMAL(3,0)) < t * CAST(40 AS DECIMAL(3,0)))
                OR b > CAST(n AS DECIMAL(12,0)) * 1.3 THEN 'High'
              WHEN (t > 0 AND k * CAST(100 AS DECIMAL(3,0)) > t * CAST(25 AS DECIMAL(3,0)))
                OR (t < 0 AND k * CAST(100 AS DECIMAL(3,0)) < t * CAST(25 AS DECIMAL(3,0)))
                OR b > CAST(n AS DECIMAL(12,0)) * 1.1 THEN 'Moderate'
              ELSE 'Low' END
  FROM sums
"""

RISK_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION client_risk(p_client_id STRING)
RETURNS TABLE (client_id STRING, total_positions INT, equity_exposure_pct DOUBLE,
               tech_concentration_pct DOUBLE, avg_beta DOUBLE, risk_level STRING)
RETURN
""" + RISK_BODY.format(schema="", key="client_risk.p_client_id", result="client_risk.p_client_id, ")


def register_lookup_functions(spark: SparkSession, holdings: DataFrame,
                              quotes: DataFrame) -> None:
    """Register the ``holdings`` and ``market_quotes`` views and the three table functions."""
    holdings.createOrReplaceTempView("holdings")
    quotes.createOrReplaceTempView("market_quotes")
    for ddl in (HOLDINGS_FUNCTION, QUOTE_FUNCTION, RISK_FUNCTION):
        spark.sql(ddl)


def sql_table_functions(spark: SparkSession, root: str) -> DataFrame:
    """Risk of every client with holdings, plus the unknown key 'C_NONE', called from SQL."""
    t = _tables(spark, root)
    register_lookup_functions(spark, t.holdings, t.market_quotes)
    return spark.sql("""
        SELECT r.* FROM (
          SELECT client_id FROM holdings WHERE client_id IS NOT NULL
          UNION SELECT 'C_NONE') keys,
        LATERAL client_risk(keys.client_id) r
    """)

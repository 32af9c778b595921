"""Portfolio jobs: each takes a session and the folder holding the raw tables.

These are the entry points a scheduler calls; they read the tables, run the
operators and return the result DataFrame (writing tables where the job's
purpose is to persist them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import conversations as conv
from tessera.operators import portfolio as pf
from tessera.session import job_folder, prepare
from tessera.sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    prepare(spark)
    return Tables(spark, root)


def priced_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Every holding beside its quote's beta and price, with market value."""
    t = _tables(spark, root)
    return pf.priced_holdings(t.holdings, t.market_quotes)


def portfolio_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk profile of every client: positions, exposures, mean beta, level."""
    t = _tables(spark, root)
    return pf.portfolio_risk(t.holdings, t.market_quotes)


def portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    """Holdings of every client named in a recorded portfolio tool call."""
    t = _tables(spark, root)
    clients = conv.requested_keys(t.messages, "get_portfolio_summary", "client_id")
    return pf.holdings_of_clients(clients, t.holdings)


def market_data_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Quotes of every ticker named in a recorded market-data tool call."""
    t = _tables(spark, root)
    tickers = conv.requested_keys(t.messages, "get_market_data", "ticker")
    return pf.quotes_of_tickers(tickers, t.market_quotes)


def risk_tool_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One risk row per client named in a recorded risk tool call, unknown clients included."""
    t = _tables(spark, root)
    clients = conv.requested_keys(t.messages, "calculate_portfolio_risk", "client_id")
    return pf.risk_for_clients(clients, t.holdings, t.market_quotes)


def top_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Each client's three largest holdings by market value."""
    t = _tables(spark, root)
    return pf.top_holdings(pf.priced_holdings(t.holdings, t.market_quotes), 3)


def sector_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Weight of each sector in each client's portfolio."""
    t = _tables(spark, root)
    return pf.sector_allocation(pf.priced_holdings(t.holdings, t.market_quotes))


def allocation_compare(spark: SparkSession, root: str) -> DataFrame:
    """Sector weights of client pairs that users asked to compare."""
    t = _tables(spark, root)
    pairs = conv.compare_pairs(t.messages)
    clients = pairs.select(F.col("client_a").alias("client_id")).unionByName(
        pairs.select(F.col("client_b").alias("client_id"))).distinct()
    wanted = t.holdings.join(clients, "client_id", "left_semi")
    alloc = pf.sector_allocation(pf.priced_holdings(wanted, t.market_quotes))
    return pf.allocation_compare(pairs, alloc, clients)


def latest_earnings(spark: SparkSession, root: str) -> DataFrame:
    """Newest earnings report of each ticker."""
    t = _tables(spark, root)
    return pf.latest_earnings(t.earnings_reports)


def sector_earnings(spark: SparkSession, root: str) -> DataFrame:
    """Technology holdings beside the client's risk level and the latest report."""
    t = _tables(spark, root)
    return pf.sector_earnings(t.holdings, t.market_quotes, t.earnings_reports, "Technology")


def missing_data(spark: SparkSession, root: str) -> DataFrame:
    """Held or requested tickers without a quote or without a report."""
    t = _tables(spark, root)
    held = t.holdings.select("ticker")
    asked = conv.requested_keys(t.messages, "get_market_data", "ticker")
    return pf.missing_data(held.unionByName(asked), t.market_quotes, t.earnings_reports)


def ticker_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Firm-wide exposure per instrument."""
    t = _tables(spark, root)
    return pf.ticker_concentration(pf.priced_holdings(t.holdings, t.market_quotes))


def client_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """One report line per client: risk, top three tickers, newest report date."""
    t = _tables(spark, root)
    return pf.client_risk_report(t.holdings, t.market_quotes, t.earnings_reports)


def holdings_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write clean and quarantined holdings; return the quarantined rows with a reason."""
    t = _tables(spark, root)
    out = out or job_folder(spark, "holdings_validation")
    clean, quarantine = pf.validate_holdings(t.holdings, t.market_quotes)
    clean.write.mode("overwrite").parquet(f"{out}/holdings_clean")
    quarantine.write.mode("overwrite").parquet(f"{out}/holdings_quarantine")
    return spark.read.parquet(f"{out}/holdings_quarantine")


def market_quotes_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write failing quote rows to a quarantine table; return counts per ticker and reason."""
    t = _tables(spark, root)
    out = out or job_folder(spark, "market_quotes_validation")
    _, quarantine = pf.validate_quotes(t.market_quotes)
    quarantine.write.mode("overwrite").parquet(f"{out}/quotes_quarantine")
    q = spark.read.parquet(f"{out}/quotes_quarantine")
    return q.groupBy("ticker", "reason").agg(F.count(F.lit(1)).alias("n_rows"))

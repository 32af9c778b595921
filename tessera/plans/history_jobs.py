"""Jobs on portfolios over time: (spark, root) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import history as hs
from tessera.session import prepare
from tessera.sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    prepare(spark)
    return Tables(spark, root)


def client_exposure_history(spark: SparkSession, root: str) -> DataFrame:
    """Equity and technology exposure and risk level of every client on every trading day."""
    t = _tables(spark, root)
    return hs.exposure_history(t.holdings_history, t.quote_history)


def client_return_risk(spark: SparkSession, root: str) -> DataFrame:
    """Yearly volatility and Sharpe ratio of every client's portfolio."""
    t = _tables(spark, root)
    return hs.return_risk(t.holdings_history, t.quote_history)


def position_gains(spark: SparkSession, root: str) -> DataFrame:
    """Average cost, realized and unrealized gain of every position."""
    t = _tables(spark, root)
    return hs.position_gains(t.holdings_history, t.quote_history)


def holding_risk_share(spark: SparkSession, root: str) -> DataFrame:
    """Which holdings drive and which dampen the ups and downs of each client's portfolio."""
    t = _tables(spark, root)
    return hs.holding_risk_share(t.holdings, t.quote_history)

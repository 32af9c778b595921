"""The assistant's lookups as lasting SQL functions with comments.

Unlike the temporary functions of ``sql_functions``, these live in a schema of the catalog,
over tables of the same schema, so that other sessions and people can find and call them (``USE assistant_tools`` first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.sql_functions import RISK_BODY
from tessera.session import job_folder, prepare
from tessera.sources.files import load_typed_tables

SCHEMA = "assistant_tools"

CLIENT = ("client_id", "string", "Client to look up, exactly as stored, such as C00000001")
# Name: what it does, its parameter, its result columns, and its query.
FUNCTIONS = {
    "get_portfolio_summary": (
        "Positions of one client; no rows for an unknown client", CLIENT, [
            ("ticker", "string", "Ticker symbol of the position"),
            ("asset_name", "string", "Name of the security"),
            ("quantity", "double", "Number of shares or units held"),
            ("avg_cost", "double", "Average purchase price a share, in dollars"),
            ("sector", "string", "Industry sector of the security"),
            ("asset_class", "string", "Kind of asset, such as Equity or Bond ETF")],
        "SELECT ticker, asset_name, CAST(quantity AS DOUBLE), avg_cost, sector, asset_class "
        "FROM {schema}holdings h WHERE h.client_id = {key}"),
    "get_market_data": (
        "Latest quote of one ticker; no rows for an unknown ticker",
        ("ticker", "string", "Ticker symbol to look up, exactly as stored"), [
            ("ticker", "string", "Ticker symbol of the quote"),
            ("current_price", "double", "Latest price in dollars"),
            ("day_change_pct", "double", "Price change since the previous close, in percent"),
            ("week_change_pct", "double", "Price change over the last week, in percent"),
            ("pe_ratio", "double", "Price divided by yearly earnings a share; 0 for funds"),
            ("dividend_yield", "double", "Yearly dividend in percent of the price"),
            ("next_earnings_date", "string", "Date of the next earnings report, as yyyy-MM-dd")],
        "SELECT q.ticker, current_price, day_change_pct, week_change_pct, pe_ratio, dividend_yield, "
        "date_format(next_earnings_date, 'yyyy-MM-dd') FROM {schema}market_quotes q WHERE q.ticker = {key}"),
    "calculate_portfolio_risk": (
        "Risk profile of one client in one row; an unknown client has no positions and low risk", CLIENT, [
            ("total_positions", "int", "Number of positions, with and without a quote"),
            ("equity_exposure_pct", "double", "Share of equities in the market value, in percent"),
            ("tech_concentration_pct", "double", "Share of technology in the market value, in percent"),
            ("avg_beta", "double", "Mean beta of the positions; 1 where it is unknown"),
            ("risk_level", "string", "High, Moderate or Low, from technology share and mean beta")],
        RISK_BODY),
}


def _declared(column: tuple[str, str, str]) -> str:
    name, kind, comment = column
    return f"{name} {kind.upper()} COMMENT '{comment}'"


def publish_functions(spark: SparkSession, schema: str = SCHEMA) -> None:
    """Create the functions in a schema that has the tables ``holdings`` and ``market_quotes``."""
    for name, (comment, parameter, columns, query) in FUNCTIONS.items():
        body = query.format(schema=f"{schema}.", key=f"{name}.{parameter[0]}", result="")
        spark.sql(f"CREATE OR REPLACE FUNCTION {schema}.{name}({_declared(parameter)}) "
                  f"RETURNS TABLE ({', '.join(map(_declared, columns))}) COMMENT '{comment}' RETURN {body}")


def function_catalog(spark: SparkSession, schema: str = SCHEMA) -> DataFrame:
    """Each parameter and result column of the functions, with what it delivers over all keys.

    ``n_values`` is the number of calls for a parameter, one for each distinct key, and the
    number of values that aren't null for a column.
    """
    # Table functions can't be called with the name of their schema.
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(schema)
    try:
        return _delivered(spark)
    finally:
        spark.catalog.setCurrentDatabase(before)


def _delivered(spark: SparkSession) -> DataFrame:
    found = None
    for name, (_, parameter, columns, _) in FUNCTIONS.items():
        table = "market_quotes" if parameter[0] == "ticker" else "holdings"
        calls = f"(SELECT DISTINCT {parameter[0]} AS k FROM {table} WHERE {parameter[0]} IS NOT NULL) keys"
        counts = ", ".join(f"count(r.{c}) AS {c}" for c, _, _ in columns)
        values = spark.sql(f"SELECT {counts} FROM {calls}, LATERAL {name}(keys.k) r")
        asked = spark.sql(f"SELECT count(*) AS n FROM {calls}")
        for rows, kind, listed in ((asked.toDF(parameter[0]), "parameter", [parameter]), (values, "column", columns)):
            lines = F.array(*(F.struct(F.lit(i).alias("position"), F.lit(c).alias("name"), F.lit(t).alias("data_type"),
                                       F.lit(text).alias("comment"), F.col(c).alias("n_values"))
                              for i, (c, t, text) in enumerate(listed, 1)))
            part = rows.select(F.lit(name).alias("function_name"), F.lit(kind).alias("kind"), F.inline(lines))
            found = part if found is None else found.union(part)
    return found


def tool_function_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Publish the lookups over freshly loaded tables, and check what each documented column delivers."""
    prepare(spark)
    load_typed_tables(spark, root, SCHEMA, ["holdings", "market_quotes"], job_folder(spark, SCHEMA))
    publish_functions(spark)
    return function_catalog(spark)

"""Holdings, quotes and reports: pricing, risk, rankings and allocations.

All operators take and return DataFrames. Tickers and client ids are matched
exactly as stored (case and spaces matter), because that is how the lookups the
assistant calls behave; the validation jobs report the rows this leaves unpriced.

The quote table is one snapshot whose size is set by the number of listed
instruments, not by the number of holdings, so Catalyst's size-based broadcast
(and AQE's runtime switch) turns the joins to it into map-side hash joins; when
its statistics say it is large the joins stay sort-merge joins.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Exact arithmetic for the risk measures: money and betas are compared and
# rounded as decimals, so a threshold or a rounding tie does not depend on the
# order in which doubles were summed.
QTY_DEC = "decimal(12,0)"
PRICE_DEC = "decimal(24,8)"
SUM_DEC = "decimal(28,8)"
BETA_DEC = "decimal(20,10)"

# Risk bands: (level, technology share above, mean beta above), tested in order.
RISK_BANDS = [("High", Decimal("40"), Decimal("1.3")), ("Moderate", Decimal("25"), Decimal("1.1"))]
HUNDRED = Decimal("100")

HOLDING_COLUMNS = ["client_id", "account_number", "ticker", "asset_name", "quantity",
                   "avg_cost", "sector", "asset_class"]
RISK_COLUMNS = ["client_id", "total_positions", "equity_exposure_pct",
                "tech_concentration_pct", "avg_beta", "risk_level"]


def priced_holdings(holdings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Left join of holdings to quotes on the identical ticker, with market value.

    A ticker quoted twice gives two rows; a holding without a quote gives one
    row with null beta, price and value.
    """
    q = quotes.select("ticker", "beta", "current_price")
    return (holdings.select(*HOLDING_COLUMNS)
            .join(q, "ticker", "left")
            .select(*HOLDING_COLUMNS, "beta", "current_price",
                    (F.col("quantity") * F.col("current_price")).alias("market_value")))


def _exact_value() -> F.Column:
    return F.col("quantity").cast(QTY_DEC) * F.col("current_price").cast(PRICE_DEC)


def _pct_above(part: F.Column, total: F.Column, threshold: Decimal) -> F.Column:
    """100 * part / total > threshold, decided exactly without dividing."""
    lhs = part * F.lit(HUNDRED)
    rhs = total * F.lit(threshold)
    return (F.when(total > 0, lhs > rhs)
            .when(total < 0, lhs < rhs)
            .otherwise(F.lit(False)))


def _pct(part: F.Column, total: F.Column) -> F.Column:
    """100 * part / total rounded half away from zero; null for a zero or null total."""
    ratio = part / F.nullif(total, F.lit(0).cast(SUM_DEC))
    return F.round(ratio.cast("decimal(30,10)") * F.lit(HUNDRED), 2).cast("double")


def risk_measures(priced: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Position count, equity and technology exposure, mean beta and risk level.

    One row per ``keys`` group (default ``client_id``) of priced holdings. A
    holding without a quote counts as a position with beta 1.0 and adds no
    value; percentages are null when the total value is zero or null. The level
    is decided on unrounded exact values; the measures are rounded half away
    from zero to two places.
    """
    keys = keys or ["client_id"]
    value = _exact_value()
    agg = (priced.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("total_positions"),
        F.sum(value).cast(SUM_DEC).alias("_total"),
        F.sum(F.when(F.col("asset_class") == "Equity", value)).cast(SUM_DEC).alias("_equity"),
        F.sum(F.when(F.col("sector") == "Technology", value)).cast(SUM_DEC).alias("_tech"),
        F.sum(F.coalesce(F.col("beta").cast(BETA_DEC), F.lit(1).cast(BETA_DEC))).alias("_beta_sum")))
    return agg.select(*keys, "total_positions", *_risk_outputs())


def _risk_outputs() -> list[F.Column]:
    total = F.col("_total")
    tech = F.coalesce(F.col("_tech"), F.lit(0).cast(SUM_DEC))
    equity = F.coalesce(F.col("_equity"), F.lit(0).cast(SUM_DEC))
    n = F.col("total_positions")
    beta_sum = F.col("_beta_sum")
    level = None
    for name, tech_above, beta_above in RISK_BANDS:
        cond = _pct_above(tech, total, tech_above) | (beta_sum > n.cast(QTY_DEC) * F.lit(beta_above))
        level = F.when(cond, name) if level is None else level.when(cond, name)
    level = level.otherwise("Low")
    return [
        _pct(equity, total).alias("equity_exposure_pct"),
        _pct(tech, total).alias("tech_concentration_pct"),
        F.round(beta_sum / F.nullif(n, F.lit(0)), 2).cast("double").alias("avg_beta"),
        level.alias("risk_level"),
    ]


def portfolio_risk(holdings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Risk profile of every client that has holdings."""
    return risk_measures(priced_holdings(holdings, quotes)).select(*RISK_COLUMNS)


def risk_for_clients(clients: DataFrame, holdings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Exactly one risk row per requested ``client_id``.

    A client with no holdings gets ``(0, null, null, null, 'Low')``: the risk
    rows are left-joined onto the requested keys rather than grouped from the
    holdings, so unknown clients do not vanish. Only the requested clients'
    holdings are aggregated (a semi join prunes the rest before the shuffle).
    """
    keys = clients.select("client_id").where(F.col("client_id").isNotNull()).distinct()
    wanted = holdings.join(keys, "client_id", "left_semi")
    risk = portfolio_risk(wanted, quotes)
    return (keys.join(risk, "client_id", "left")
            .select("client_id",
                    F.coalesce("total_positions", F.lit(0)).cast("int").alias("total_positions"),
                    "equity_exposure_pct", "tech_concentration_pct", "avg_beta",
                    F.coalesce("risk_level", F.lit("Low")).alias("risk_level")))


def holdings_of_clients(clients: DataFrame, holdings: DataFrame) -> DataFrame:
    """Positions of each requested client; quantity is returned as a double."""
    keys = clients.select("client_id").where(F.col("client_id").isNotNull()).distinct()
    return (holdings.join(keys, "client_id", "left_semi")
            .select("client_id", "ticker", "asset_name",
                    F.col("quantity").cast("double").alias("quantity"),
                    "avg_cost", "sector", "asset_class"))


QUOTE_COLUMNS = ["ticker", "current_price", "day_change_pct", "week_change_pct", "pe_ratio",
                 "dividend_yield", "next_earnings_date"]


def quotes_of_tickers(tickers: DataFrame, quotes: DataFrame) -> DataFrame:
    """Quote and fundamentals for each requested ticker; the date as YYYY-MM-DD text."""
    keys = tickers.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    return (quotes.join(keys, "ticker", "left_semi")
            .select(*QUOTE_COLUMNS[:-1],
                    F.date_format("next_earnings_date", "yyyy-MM-dd").alias("next_earnings_date")))


def top_holdings(priced: DataFrame, n: int = 3) -> DataFrame:
    """Each client's ``n`` largest holdings by market value.

    The filter on ``row_number`` becomes a per-group limit that Spark also
    applies before the shuffle, so even the largest account ships only ``n``
    rows per map task.
    """
    w = Window.partitionBy("client_id").orderBy(
        F.col("market_value").desc_nulls_last(), F.col("ticker").asc_nulls_last(),
        F.col("account_number").asc_nulls_last(), F.col("quantity").desc_nulls_last())
    return (priced.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("client_id", F.col("rank").cast("int").alias("rank"), "ticker", "quantity",
                    "current_price", "market_value"))


def sector_allocation(priced: DataFrame, by: str = "sector") -> DataFrame:
    """Weight of each bucket (sector as stored, null its own bucket) per client."""
    buckets = priced.groupBy("client_id", by).agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.coalesce(F.sum("market_value"), F.lit(0.0)).alias("market_value"))
    totals = buckets.groupBy("client_id").agg(F.sum("market_value").alias("_total"))
    return (buckets.join(totals, "client_id")
            .select("client_id", by, "n_positions", "market_value",
                    (F.col("market_value") * 100 / F.nullif(F.col("_total"), F.lit(0.0)))
                    .alias("pct")))


def allocation_compare(pairs: DataFrame, allocation: DataFrame, clients: DataFrame,
                       by: str = "sector") -> DataFrame:
    """Side-by-side bucket weights for client pairs.

    ``pairs`` has ``client_a, client_b``; ``allocation`` is the output of
    :func:`sector_allocation`; ``clients`` lists clients with holdings. A bucket
    held by only one side weighs 0 on the other; a side with no holdings or a
    zero total value gives null.
    """
    pairs = pairs.select("client_a", "client_b").distinct()
    alloc = allocation.select("client_id", by, "pct")
    has_value = (allocation.groupBy("client_id")
                 .agg(F.max(F.col("pct").isNotNull()).alias("_valued")))
    side_a = pairs.join(alloc.withColumnRenamed("client_id", "client_a"), "client_a")
    side_b = pairs.join(alloc.withColumnRenamed("client_id", "client_b"), "client_b")
    buckets = (side_a.select("client_a", "client_b", by)
               .unionByName(side_b.select("client_a", "client_b", by)).distinct())
    a = alloc.select(F.col("client_id").alias("client_a"), F.col(by).alias("_ba"),
                     F.col("pct").alias("_pa"))
    b = alloc.select(F.col("client_id").alias("client_b"), F.col(by).alias("_bb"),
                     F.col("pct").alias("_pb"))
    va = has_value.select(F.col("client_id").alias("client_a"), F.col("_valued").alias("_va"))
    vb = has_value.select(F.col("client_id").alias("client_b"), F.col("_valued").alias("_vb"))
    joined = (buckets
              .join(a, (buckets.client_a == a.client_a) & buckets[by].eqNullSafe(a._ba), "left")
              .drop(a.client_a)
              .join(b, (buckets.client_b == b.client_b) & buckets[by].eqNullSafe(b._bb), "left")
              .drop(b.client_b)
              .join(va, "client_a", "left").join(vb, "client_b", "left"))
    pct_a = F.when(F.coalesce(F.col("_va"), F.lit(False)), F.coalesce("_pa", F.lit(0.0)))
    pct_b = F.when(F.coalesce(F.col("_vb"), F.lit(False)), F.coalesce("_pb", F.lit(0.0)))
    return joined.select("client_a", "client_b", by, pct_a.alias("pct_a"), pct_b.alias("pct_b"),
                         (pct_a - pct_b).alias("diff"))


def latest_earnings(reports: DataFrame) -> DataFrame:
    """The newest report of each ticker.

    Greatest ``report_date``, then smallest ``doc_id``, then smallest text with
    null last. Expressed as a ``min`` over an ordering struct, which Spark
    combines map-side, so a ticker with many reports is never sorted in one task.
    """
    order = F.struct(
        (-F.unix_date("report_date")).alias("d"),
        F.col("doc_id").alias("doc_id"),
        F.col("indexed_doc").isNull().alias("n"),
        F.col("indexed_doc").alias("indexed_doc"),
        F.col("company").alias("company"),
        F.col("report_date").alias("report_date"))
    best = reports.groupBy("ticker").agg(F.min(order).alias("_b"))
    return best.select("ticker", F.col("_b.doc_id").alias("doc_id"),
                       F.col("_b.company").alias("company"),
                       F.col("_b.report_date").alias("report_date"),
                       F.col("_b.indexed_doc").alias("indexed_doc"))


def sector_earnings(holdings: DataFrame, quotes: DataFrame, reports: DataFrame,
                    sector: str = "Technology") -> DataFrame:
    """Holdings in one sector beside the client's risk level and the ticker's latest report."""
    priced = priced_holdings(holdings, quotes)
    in_sector = priced.where(F.col("sector") == sector)
    clients = in_sector.select("client_id").distinct()
    risk = risk_measures(priced.join(clients, "client_id", "left_semi")).select(
        "client_id", "risk_level")
    latest = latest_earnings(reports).select("ticker", "doc_id", "report_date")
    return (in_sector.join(risk, "client_id", "left").join(latest, "ticker", "left")
            .select("client_id", "ticker", "market_value", "risk_level", "doc_id",
                    "report_date"))


def missing_data(tickers: DataFrame, quotes: DataFrame, reports: DataFrame) -> DataFrame:
    """Considered tickers that match no quote (``quote``) or no report (``report``)."""
    t = tickers.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    no_quote = t.join(quotes.select("ticker"), "ticker", "left_anti").withColumn(
        "missing", F.lit("quote"))
    no_report = t.join(reports.select("ticker"), "ticker", "left_anti").withColumn(
        "missing", F.lit("report"))
    return no_quote.unionByName(no_report)


def ticker_concentration(priced: DataFrame) -> DataFrame:
    """Firm-wide exposure per ticker over priced rows: holders, quantity, value, share."""
    valued = priced.where(F.col("market_value").isNotNull())
    per = valued.groupBy("ticker").agg(
        F.countDistinct("client_id").alias("holders"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("market_value").alias("market_value"))
    total = per.agg(F.sum("market_value").alias("_all")).withColumn("_k", F.lit(1))
    return (per.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .select("ticker", "holders", "total_quantity", "market_value",
                    (F.col("market_value") * 100 / F.nullif(F.col("_all"), F.lit(0.0)))
                    .alias("share_pct")))


def client_risk_report(holdings: DataFrame, quotes: DataFrame, reports: DataFrame) -> DataFrame:
    """One line per client: risk figures, top three tickers, newest report date held."""
    priced = priced_holdings(holdings, quotes)
    risk = risk_measures(priced)
    top = (top_holdings(priced, 3).groupBy("client_id")
           .agg(F.sort_array(F.collect_list(F.struct("rank", "ticker"))).alias("_t"))
           .select("client_id", F.transform("_t", lambda s: s["ticker"]).alias("top_tickers")))
    report_dates = reports.groupBy("ticker").agg(F.max("report_date").alias("_d"))
    newest = (holdings.select("client_id", "ticker").distinct()
              .join(report_dates, "ticker")
              .groupBy("client_id").agg(F.max("_d").alias("latest_report_date")))
    return (risk.join(top, "client_id", "left").join(newest, "client_id", "left")
            .select("client_id", "risk_level", "total_positions", "avg_beta",
                    F.coalesce("top_tickers", F.array().cast("array<string>")).alias("top_tickers"),
                    "latest_report_date"))


# Quarantine reasons for holdings, in the order they are tested.
HOLDING_RULES = ["null_key", "null_quantity", "non_positive_quantity", "unknown_ticker",
                 "repeated_row"]


def validate_holdings(holdings: DataFrame, quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split holdings into clean rows and quarantined rows with the first failing rule.

    Exact copies are grouped with a count (an ordinary aggregate, combined
    map-side), so a row repeated millions of times never lands in one task as
    a list; the copies are expanded again on output. Clean plus quarantined
    rows give back the input multiset.
    """
    known = quotes.select("ticker").distinct().withColumn("_known", F.lit(True))
    groups = (holdings.select(*HOLDING_COLUMNS).groupBy(*HOLDING_COLUMNS)
              .agg(F.count(F.lit(1)).alias("_n"))
              .join(known, "ticker", "left"))
    rule = (F.when(F.col("client_id").isNull() | F.col("ticker").isNull(), "null_key")
            .when(F.col("quantity").isNull(), "null_quantity")
            .when(F.col("quantity") <= 0, "non_positive_quantity")
            .when(F.col("_known").isNull(), "unknown_ticker"))
    tagged = groups.withColumn("_rule", rule)
    tagged = tagged.select(*HOLDING_COLUMNS, "_n", "_rule")
    clean = (tagged.where(F.col("_rule").isNull()).select(*HOLDING_COLUMNS))
    failed = (tagged.where(F.col("_rule").isNotNull())
              .select(*HOLDING_COLUMNS, F.col("_rule").alias("reason"),
                      F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_i")))
    repeats = (tagged.where(F.col("_rule").isNull() & (F.col("_n") > 1))
               .select(*HOLDING_COLUMNS, F.lit("repeated_row").alias("reason"),
                       F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_i")))
    quarantine = failed.unionByName(repeats).drop("_i")
    return clean, quarantine


QUOTE_RULES = ["duplicate_ticker", "null_beta", "non_positive_price"]


def validate_quotes(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quote rows that break the snapshot's expectations.

    Returns ``(report, quarantine)``: ``report`` has one row per ticker and
    reason with the number of rows it applies to; ``quarantine`` holds each
    failing quote row with its reason.
    """
    counts = quotes.groupBy("ticker").agg(F.count(F.lit(1)).alias("_rows"))
    per_row = quotes.join(counts, "ticker")
    flags = F.array(
        F.when(F.col("_rows") > 1, F.lit("duplicate_ticker")),
        F.when(F.col("beta").isNull(), F.lit("null_beta")),
        F.when(F.col("current_price").isNull() | (F.col("current_price") <= 0),
               F.lit("non_positive_price")))
    exploded = per_row.select(*quotes.columns, F.explode(F.array_compact(flags)).alias("reason"))
    report = exploded.groupBy("ticker", "reason").agg(F.count(F.lit(1)).alias("n_rows"))
    return report, exploded

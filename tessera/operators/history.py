"""Portfolios over time: dated positions valued with dated quotes.

Both histories state a value from one date until the next, so finding what held on a day is
an as-of join. It is done without comparing every row with every day: each ticker's quotes
become one array with an entry for every trading day, each position's row knows where its
days begin and end, and a join on the ticker cuts that stretch out of the array. Clients stay together
all the way, so the rows of single days are summed up in the task that makes them.

A position is a ticker in one account of a client. Trading days are the dates on which any
ticker has a quote; their number follows the calendar, not the size of the tables.
"""

from __future__ import annotations

import sys
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import latest
from tessera.operators.portfolio import PRICE_DEC, RISK_COLUMNS, risk_measures

# Executors need the libraries above, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRADING_DAYS_A_YEAR = 252
# Positions, and daily prices of all tickers, that one task compares.
BLOCK_POSITIONS, BLOCK_PRICES = 2_000_000, 12_000_000
# Rows of the history that one task values.
BLOCK_HISTORY = 500_000
# Prices are summed up as whole dollars and parts of a dollar.
PRICE_PARTS, NO_PRICE = 10 ** 8, -2 ** 63
# Days of positions that one task makes at most, and daily quotes that are sent to every executor at most.
TASK_DAYS, SENT_QUOTES = 5_000_000, 3_000_000
POSITION = ["client_id", "account_number", "ticker"]
QUOTES = "array<struct<day:date,current_price:double,beta:double,next_price:double>>"


def trading_days(quotes: DataFrame) -> list[date]:
    """All dates with a quote, in order."""
    return sorted(r.quote_date for r in quotes.select("quote_date").distinct().collect())


def _days(days: list[date]) -> Column:
    return F.array(*map(F.lit, days)).cast("array<date>")


def _days_before(days: list[date], moment: str) -> Column:
    """How many trading days lie before a date; all of them for null."""
    return F.when(F.col(moment).isNull(), len(days)).otherwise(F.size(F.filter(_days(days), lambda d: d < F.col(moment))))


def daily_quotes(quotes: DataFrame, days: list[date]) -> DataFrame:
    """One row per ticker: ``quotes``, its last known quote on every trading day and the price a day later.

    Entries before a ticker's first quote have no price. A quote that was loaded later replaces
    an earlier one of the same date.
    """
    ticker = Window.partitionBy("ticker").orderBy("quote_date")
    stated = (quotes.groupBy("ticker", "quote_date").agg(latest(["loaded_at"], ["close_price", "beta"]).alias("q"))
              .select("ticker", "quote_date", "q.close_price", "q.beta")
              .withColumn("next_date", F.lead("quote_date").over(ticker)).withColumn("next_close", F.lead("close_price").over(ticker))
              .withColumn("at", F.array_position(_days(days), F.col("quote_date")).cast("int"))
              .withColumn("until", F.coalesce(F.array_position(_days(days), F.col("next_date")).cast("int"), F.lit(len(days) + 1))))
    # A quote holds until the next one, whose price is the following day's for the last of its days.
    held = F.transform(F.sequence("at", F.col("until") - 1), lambda i: F.struct(
        F.element_at(_days(days), i).alias("day"), F.col("close_price").alias("current_price"), "beta",
        F.when(i == len(days), None).when(i == F.col("until") - 1, F.col("next_close")).otherwise(F.col("close_price")).alias("next_price")))
    filled = stated.groupBy("ticker").agg(
        F.min("at").alias("first"), F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("at", held.alias("held")))),
                                                          lambda x: x["held"])).alias("filled"))
    blank = F.slice(_no_quotes(days), F.lit(1), F.col("first") - 1)
    return filled.select("ticker", F.concat(blank, F.col("filled").cast(QUOTES)).alias("quotes"))


def _no_quotes(days: list[date]) -> Column:
    none = F.lit(None).cast("double")
    return F.transform(_days(days), lambda d: F.struct(
        d.alias("day"), none.alias("current_price"), none.alias("beta"), none.alias("next_price"))).cast(QUOTES)


def _stated_positions(history: DataFrame, keep: list[str]) -> DataFrame:
    """Each position's state from each date on; what was recorded last for a date counts."""
    return (history.groupBy(*POSITION, "as_of").agg(latest(["recorded_at"], keep).alias("p"))
            .select(*POSITION, "as_of", *(f"p.{c}" for c in keep)))


def _open_spans(history: DataFrame, days: list[date]) -> DataFrame:
    """Each open state of a position with the number of trading days ``before`` it and the ``n_days`` it lasts."""
    following = Window.partitionBy(*POSITION).orderBy("as_of")
    return (_stated_positions(history, ["quantity", "sector", "asset_class"])
            .withColumn("next_as_of", F.lead("as_of").over(following))
            .where("quantity is null or quantity != 0")
            .withColumn("before", _days_before(days, "as_of")).withColumn("n_days", _days_before(days, "next_as_of") - F.col("before"))
            .where("n_days > 0").drop("as_of", "next_as_of"))


def position_days(history: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each open position on each trading day, with that day's quote and the next day's price.

    A position is open from a row until its next one, unless the row's quantity is 0. A
    position without a quote is there too, with null prices. The rows of a client are in one partition,
    and there are more partitions the longer the history is.
    """
    days = trading_days(quotes)
    history = history.repartition(1 + history.count() * len(days) // TASK_DAYS, "client_id")
    daily = daily_quotes(quotes, days)
    if quotes.select("ticker").distinct().count() * len(days) <= SENT_QUOTES:
        daily = F.broadcast(daily)
    own = F.slice(F.coalesce("quotes", _no_quotes(days)), F.col("before") + 1, F.col("n_days"))
    return (_open_spans(history, days).join(daily, "ticker", "left")
            .select(*POSITION, "quantity", "sector", "asset_class", F.inline(own)))


def exposure_history(history: DataFrame, quotes: DataFrame) -> DataFrame:
    """Risk profile of every client on every trading day with an open position."""
    measures = risk_measures(position_days(history, quotes), ["client_id", "day"])
    return measures.select("client_id", "day", *RISK_COLUMNS[1:])


def _worth(quantity: np.ndarray, whole: np.ndarray, rest: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """What each client's positions are worth, summed up in integers, so that opposite positions cancel out exactly."""
    dollars, parts = np.add.reduceat(quantity * whole, starts), np.add.reduceat(quantity * rest, starts)
    return dollars + parts // PRICE_PARTS + parts % PRICE_PARTS / PRICE_PARTS


def _gains(held: pa.Table, prices: pa.Table) -> pa.Table:
    """``client_id, gains``: the returns of some clients over a stretch of days, null for days without one."""
    place = pc.index_in(held["ticker"], value_set=prices["ticker"])
    held, place = held.filter(pc.is_valid(place)), place.drop_null().to_numpy()
    clients = held["client_id"].combine_chunks().dictionary_encode()
    order = np.argsort(clients.indices.to_numpy(), kind="stable")
    client, place = clients.indices.to_numpy()[order], place[order]
    quantity, first, last = (held[c].to_numpy()[order].astype(np.int64) for c in ("quantity", "first", "last"))
    whole, rest = (np.ascontiguousarray(prices[c].combine_chunks().flatten().to_numpy().reshape(len(prices), -1).T) if len(held)
                   else np.zeros((1, 0), np.int64) for c in ("whole", "rest"))
    gains = np.full((len(clients.dictionary), len(whole) - 1), np.nan)
    for day in range(len(whole) - 1):
        known = (whole[day] != NO_PRICE) & (whole[day + 1] != NO_PRICE)
        own = np.flatnonzero((first <= day) & (day < last) & known[place])
        if len(own):
            starts = np.flatnonzero(np.diff(client[own], prepend=-1))
            before, after = (_worth(quantity[own], whole[d][place[own]], rest[d][place[own]], starts) for d in (day, day + 1))
            some = before > 0
            gains[client[own][starts][some], day] = after[some] / before[some] - 1
    flat = pa.array(gains.ravel(), from_pandas=True)
    return pa.table([clients.dictionary, pa.ListArray.from_arrays(np.arange(len(gains) + 1, dtype=np.int32) * gains.shape[1], flat)],
                    names=["client_id", "gains"])


def _daily_gains(history: DataFrame, quotes: DataFrame) -> DataFrame:
    """``client_id, gain``: every client's daily returns.

    Positions are never written out day by day: a task gets a block of clients and the prices of all tickers
    over a stretch of days, so its memory doesn't grow with the tables.
    """
    days = trading_days(quotes)
    steps = max(len(days) - 1, 1)
    n_blocks = 1 + history.count() // BLOCK_HISTORY
    clients, tickers = (table.select(c).distinct().count() for table, c in ((history, "client_id"), (quotes, "ticker")))
    stretch = max(1, min(steps, BLOCK_PRICES // max(1, tickers, clients // n_blocks)))
    n_stretches = -(-steps // stretch)
    # A position is sent only to the stretches in which it is open.
    part = F.explode(F.sequence(F.least(F.floor(F.col("before") / stretch), F.lit(n_stretches - 1)),
                                F.least(F.floor((F.col("before") + F.col("n_days") - 1) / stretch), F.lit(n_stretches - 1)))).alias("part")
    left = (_open_spans(history.repartition(4 * n_blocks, "client_id"), days).where("quantity is not null and client_id is not null")
            .select("client_id", "ticker", "quantity", "before", "n_days", F.pmod(F.xxhash64("client_id"), F.lit(n_blocks)).cast("int").alias("block"), part)
            .select("client_id", "ticker", "quantity", "block", F.col("part").cast("int").alias("part"), (F.col("before") - F.col("part") * stretch).cast("int").alias("first"),
                    (F.col("before") + F.col("n_days") - F.col("part") * stretch).cast("int").alias("last")))
    price = F.transform("quotes", lambda q: q["current_price"].cast(PRICE_DEC))
    whole = F.transform("price", lambda p: F.coalesce(F.floor(p).cast("long"), F.lit(NO_PRICE)))
    rest = F.transform("price", lambda p: F.coalesce(((p - F.floor(p)) * PRICE_PARTS).cast("long"), F.lit(0).cast("long")))
    # The last day of a stretch is the first of the next one; days after the last have no price.
    closes = (daily_quotes(quotes, days).where("ticker is not null").select("ticker", price.alias("price")).select("ticker", whole.alias("whole"), rest.alias("rest"))
              .select("ticker", *(F.concat(c, F.array_repeat(F.lit(none).cast("long"), n_stretches * stretch + 1 - len(days))).alias(c)
                                  for c, none in (("whole", NO_PRICE), ("rest", 0)))).checkpoint())
    right = (closes.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(n_stretches - 1))).alias("part"))
             .select("ticker", "block", "part", *(F.slice(c, F.col("part") * stretch + 1, F.lit(stretch + 1)).alias(c) for c in ("whole", "rest"))))
    left, right = (side.repartition(2 * n_blocks * n_stretches, "block", "part").groupBy("block", "part") for side in (left, right))
    return (left.cogroup(right).applyInArrow(_gains, "client_id string, gains array<double>")
            .select("client_id", F.explode("gains").alias("gain")).where("gain is not null"))


def return_risk(history: DataFrame, quotes: DataFrame) -> DataFrame:
    """Yearly volatility and Sharpe ratio (risk-free rate 0) of every client's daily returns.

    A day's return compares the same positions at its prices and at those of the next day, so
    buying and selling is no return. Days whose positions are worth nothing have none.
    """
    risk = _daily_gains(history, quotes).groupBy("client_id").agg(
        F.count("*").alias("n_returns"), F.avg("gain").alias("mean"),
        (F.stddev_samp("gain") * F.sqrt(F.lit(TRADING_DAYS_A_YEAR))).alias("volatility"))
    return history.select("client_id").distinct().join(risk, "client_id", "left").select(
        "client_id", F.coalesce("n_returns", F.lit(0)).alias("n_returns"), "volatility",
        F.when(F.col("volatility") > 0, F.col("mean") * TRADING_DAYS_A_YEAR / F.col("volatility")).alias("sharpe_ratio"))


def _shared_changes(held: pa.Table, prices: pa.Table) -> pa.Table:
    """For each position: sums over some days of its price changes squared and times its client's gains, and of these squared."""
    place = pc.index_in(held["ticker"], value_set=prices["ticker"])
    held, place = held.filter(pc.is_valid(place)), place.drop_null().to_numpy()
    clients = held["client_id"].combine_chunks().dictionary_encode()
    client, quantity = clients.indices.to_numpy(), held["quantity"].to_numpy().astype(np.float64)
    flat = prices["changes"].combine_chunks().flatten().to_numpy()
    changes = np.ascontiguousarray(flat.reshape(len(prices), -1).T) if len(flat) else np.zeros((0, len(prices)))
    shared, whole = np.zeros(len(held)), np.zeros(len(clients.dictionary))
    for change in changes:
        own = change[place]
        gains = np.bincount(client, weights=quantity * own, minlength=len(whole))
        shared += own * gains[client]
        whole += gains * gains
    return pa.table([held["client_id"], held["ticker"], held["quantity"], pa.array((changes * changes).sum(axis=0)[place]),
                     pa.array(shared), pa.array(whole[client])], names=["client_id", "ticker", "quantity", "own", "shared", "whole"])


def holding_risk_share(holdings: DataFrame, quotes: DataFrame) -> DataFrame:
    """How much each holding adds to the ups and downs of its client's portfolio.

    ``volatility`` is the standard deviation of the holding's daily gains in dollars;
    ``risk_share`` their covariance with the client's gains over the variance of these. The
    shares of a client add up to 1; a negative one dampens.

    A holding's gains are its quantity times its ticker's price changes, so they are never written
    out: a task gets a block of clients and the changes of all tickers over a stretch of days.
    """
    days = trading_days(quotes)
    steps = max(len(days) - 1, 0)
    held = holdings.where("quantity is not null").groupBy("client_id", "ticker").agg(F.sum("quantity").alias("quantity")).checkpoint()
    change = F.transform(F.slice("quotes", 1, steps), lambda q: F.coalesce(q["next_price"] - q["current_price"], F.lit(0.0)))
    # Changes less their mean, so that sums of squares don't cancel; equal changes give exactly 0.
    moved = F.transform("changes", lambda x: x - F.col("changes")[0])
    mean = F.aggregate("moved", F.lit(0.0), lambda total, x: total + x) / max(steps, 1)
    prices = (daily_quotes(quotes, days).select("ticker", change.alias("changes")).select("ticker", moved.alias("moved"))
              .withColumn("mean", mean).select("ticker", F.transform("moved", lambda x: x - F.col("mean")).alias("changes")).checkpoint())
    n_blocks = max(1, -(-held.count() // BLOCK_POSITIONS))
    stretch = max(1, min(steps, BLOCK_PRICES // max(1, prices.count())))
    n_stretches = max(1, -(-steps // stretch))
    stretches = F.explode(F.sequence(F.lit(0), F.lit(n_stretches - 1))).alias("part")
    blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
    left = held.select("*", F.pmod(F.xxhash64("client_id"), F.lit(n_blocks)).cast("int").alias("block"), stretches)
    right = prices.select("*", blocks).select("ticker", "changes", "block", stretches).select(
        "ticker", "block", "part", F.slice("changes", F.col("part") * stretch + 1, F.lit(stretch)).alias("changes"))
    left, right = (side.repartition(2 * n_blocks * n_stretches, "block", "part").groupBy("block", "part") for side in (left, right))
    sums = (left.cogroup(right).applyInArrow(_shared_changes, "client_id string, ticker string, quantity long, own double, shared double, whole double")
            .groupBy("client_id", "ticker").agg(F.first("quantity").alias("quantity"), *(F.sum(c).alias(c) for c in ("own", "shared", "whole"))))
    known = F.lit(steps > 1)
    return sums.select("client_id", "ticker", "quantity",
                       F.when(known, F.abs("quantity") * F.sqrt(F.col("own") / max(steps - 1, 1))).alias("volatility"),
                       F.when(known & (F.col("whole") > 0), F.col("quantity") * F.col("shared") / F.col("whole")).alias("risk_share"))


def position_gains(history: DataFrame, quotes: DataFrame) -> DataFrame:
    """Average cost, realized and unrealized gain of every position, from its dated quantities.

    A change in quantity is a purchase or sale at the last known price. A purchase averages its
    price into the cost of the shares held, a sale realizes the difference from that cost, and
    a closed position starts anew. Rows with null or negative quantity are left out; positions
    with a trade that has no price have no gains.
    """
    days = trading_days(quotes)
    stated = _stated_positions(history.where("quantity >= 0"), ["quantity"])
    # The last trading day up to a date is where the quote known on that date stands.
    known = F.size(F.filter(_days(days), lambda d: d <= F.col("as_of")))
    priced = (stated.join(daily_quotes(quotes, days), "ticker", "left")
              .select(*POSITION, "as_of", "quantity", F.element_at("quotes", -1)["current_price"].alias("last_price"),
                      F.when(known > 0, F.get("quotes", known - 1)["current_price"]).alias("price")))
    start = F.struct(F.lit(0).alias("quantity"), F.lit(0.0).alias("cost"), F.lit(0.0).alias("gain"), F.lit(True).alias("known"))

    def trade(state, row):
        bought, price = row["quantity"] - state["quantity"], F.coalesce(row["price"], F.lit(0.0))
        cost = (F.when(row["quantity"] == 0, 0.0)
                .when(bought > 0, (state["quantity"] * state["cost"] + bought * price) / row["quantity"]).otherwise(state["cost"]))
        sold = F.when(bought < 0, -bought * (price - state["cost"])).otherwise(0.0)
        return F.struct(row["quantity"].alias("quantity"), cost.alias("cost"), (state["gain"] + sold).alias("gain"),
                        (state["known"] & ((bought == 0) | row["price"].isNotNull())).alias("known"))

    trades = F.sort_array(F.collect_list(F.struct("as_of", "quantity", "price")))
    ended = priced.groupBy(*POSITION).agg(F.aggregate(trades, start, trade).alias("s"), F.first("last_price").alias("last_price"))
    open_gain = F.when(F.col("s.quantity") == 0, 0.0).otherwise(F.col("s.quantity") * (F.col("last_price") - F.col("s.cost")))
    return ended.select(
        *POSITION, "s.quantity", F.when(F.col("s.known") & (F.col("s.quantity") > 0), F.round("s.cost", 6)).alias("avg_cost"),
        F.when(F.col("s.known"), F.round("s.gain", 6)).alias("realized_gain"),
        F.when(F.col("s.known"), F.round(open_gain, 6)).alias("unrealized_gain"))

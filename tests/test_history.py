"""Portfolios over time against a plain day-by-day reading. All positions and prices are made up."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import covariance, mean, stdev, variance

import pytest
from pyspark.sql import functions as F

from tessera.operators import history
from tessera.operators.portfolio import portfolio_risk

START = date(2024, 1, 1)


def tables(seed):
    """Gaps, late starts, corrections, repeated rows, closed and reopened positions, unquoted tickers."""
    rng, quotes, held = random.Random(seed), [], []
    for ticker in "ABCD":
        for i in range(rng.choice([0, 4]), 12):
            if rng.random() < 0.8:
                rows = [(ticker, START + timedelta(i), round(rng.uniform(5, 50), 2), rng.choice([None, 0.8, 1.4]), datetime(2024, 3, 1))]
                if rng.random() < 0.2:
                    rows.append((*rows[0][:2], round(rng.uniform(5, 50), 2), 1.0, datetime(2024, 3, 2)))
                quotes += rows + rows[:rng.randint(0, 1)]
    for client in ("C1", "C2", "C3"):
        for ticker in rng.sample("ABCDX", 4):
            sector = rng.choice(["Technology", "Energy", None])
            for n in range(rng.randint(1, 4)):
                row = (client, "a1", ticker, START + timedelta(rng.randint(-3, 14)), rng.choice([0, 0, 5, 10, 7, None, -2]), sector,
                       rng.choice(["Equity", "Bond ETF"]), datetime(2024, 4, 1, n))
                held += [row] * rng.randint(1, 2)
    return held, quotes


def quote_on(quotes, ticker, day):
    return max(((q[1], q[4], q) for q in quotes if q[0] == ticker and q[1] <= day), key=lambda x: x[:2], default=(None, None, None))[2]


def states(held):
    """Each position's rows by date, the one recorded last for each date."""
    out = defaultdict(dict)
    for row in sorted(held, key=lambda r: r[7]):
        out[row[:3]][row[3]] = row
    return out


def open_on(held, day):
    for rows in states(held).values():
        row = rows[max((d for d in rows if d <= day), default=None)] if min(rows) <= day else None
        if row and row[4] != 0:
            yield row


@pytest.fixture(params=[1, 2, 3])
def made(spark, request):
    held, quotes = tables(request.param)
    return held, quotes, spark.createDataFrame(
        held, "client_id string, account_number string, ticker string, as_of date, quantity int, sector string, "
              "asset_class string, recorded_at timestamp"), spark.createDataFrame(
        quotes, "ticker string, quote_date date, close_price double, beta double, loaded_at timestamp")


def test_exposure_history(spark, made):
    held, quotes, positions, prices = made
    got = {(r.client_id, r.day): tuple(r)[2:] for r in history.exposure_history(positions, prices).collect()}
    expected = {}
    for day in sorted({q[1] for q in quotes}):
        rows = [(r[0], r[1], r[2], None, r[4], None, r[5], r[6]) for r in open_on(held, day)]
        known = [q for q in (quote_on(quotes, t, day) for t in "ABCD") if q]
        if rows:
            h = spark.createDataFrame(rows, "client_id string, account_number string, ticker string, asset_name string, quantity int, "
                                            "avg_cost double, sector string, asset_class string")
            q = spark.createDataFrame([(q[0], q[2], q[3]) for q in known], "ticker string, current_price double, beta double")
            expected |= {(r.client_id, day): tuple(r)[1:] for r in portfolio_risk(h, q).collect()}
    assert got == expected


def test_return_risk(made):
    held, quotes, positions, prices = made
    days, returns = sorted({q[1] for q in quotes}), defaultdict(list)
    for day, after in zip(days, days[1:]):
        worth = defaultdict(lambda: [0.0, 0.0])
        for r in open_on(held, day):
            if r[4] is not None and quote_on(quotes, r[2], day):
                for k, d in enumerate((day, after)):
                    worth[r[0]][k] += r[4] * quote_on(quotes, r[2], d)[2]
        for client, (v0, v1) in worth.items():
            if v0 > 1e-9:
                returns[client].append(v1 / v0 - 1)
    got = {r.client_id: r for r in history.return_risk(positions, prices).collect()}
    assert set(got) == {r[0] for r in held}
    for client, row in got.items():
        own = returns[client]
        assert row.n_returns == len(own)
        volatility = stdev(own) * math.sqrt(252) if len(own) > 1 else None
        assert row.volatility == (volatility if volatility is None else pytest.approx(volatility))
        assert row.sharpe_ratio == (pytest.approx(mean(own) * 252 / volatility) if volatility else None)


def test_position_gains(made):
    held, quotes, positions, prices = made
    expected = {}
    for key, rows in states([r for r in held if r[4] is not None and r[4] >= 0]).items():
        quantity, cost, gain, known = 0, 0.0, 0.0, True
        for day in sorted(rows):
            change, quote = rows[day][4] - quantity, quote_on(quotes, key[2], day)
            known &= change == 0 or quote is not None
            price = quote[2] if quote else 0
            if change > 0:
                cost = (quantity * cost + change * price) / (quantity + change)
            gain += max(-change, 0) * (price - cost)
            quantity += change
            cost *= quantity > 0
        last = quote_on(quotes, key[2], date.max)
        expected[key] = (quantity, cost if known and quantity else None, gain if known else None,
                         (quantity * (last[2] - cost) if quantity else 0.0) if known else None)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in history.position_gains(positions, prices).collect()}
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert got[key] == tuple(v if v is None else pytest.approx(v, abs=2e-6) for v in values), key


def test_holding_risk_share(made):
    held, quotes, positions, prices = made
    days, quantity = sorted({q[1] for q in quotes}), defaultdict(int)
    for r in held:
        if r[4] is not None and r[2] in {q[0] for q in quotes}:
            quantity[r[0], r[2]] += r[4]
    gains = {k: [n * (quote_on(quotes, k[1], b)[2] - quote_on(quotes, k[1], a)[2]) if quote_on(quotes, k[1], a) else 0.0
                 for a, b in zip(days, days[1:])] for k, n in quantity.items()}
    got = {tuple(r)[:2]: r for r in history.holding_risk_share(positions, prices).collect()}
    assert {k: r.quantity for k, r in got.items()} == quantity
    for key, row in got.items():
        whole = [sum(g) for g in zip(*(v for k, v in gains.items() if k[0] == key[0]))]
        assert row.volatility == pytest.approx(stdev(gains[key]))
        assert row.risk_share == (pytest.approx(covariance(gains[key], whole) / variance(whole)) if variance(whole) else None)


def test_risk_share_in_blocks_of_clients_and_days(made, monkeypatch):
    positions, prices = made[2:]
    whole = {tuple(r)[:2]: tuple(r)[2:] for r in history.holding_risk_share(positions, prices).collect()}
    monkeypatch.setattr(history, "BLOCK_POSITIONS", 4)
    monkeypatch.setattr(history, "BLOCK_PRICES", 15)
    parts = {tuple(r)[:2]: tuple(r)[2:] for r in history.holding_risk_share(positions, prices).collect()}
    assert set(parts) == set(whole)
    for key, row in parts.items():
        assert row == tuple(v if v is None else pytest.approx(v) for v in whole[key])
    one_day = prices.where("quote_date = date'2024-01-05'")
    assert all(r.volatility is None and r.risk_share is None for r in history.holding_risk_share(positions, one_day).collect())


def test_no_rows(made):
    positions, prices = made[2:]
    assert history.exposure_history(positions.limit(0), prices).count() == 0
    assert history.return_risk(positions, prices.limit(0)).where("n_returns > 0").count() == 0


def many_clients(spark):
    """Made-up positions of 40 clients in five tickers, and their quotes on ten days."""
    start = date(2024, 1, 1)
    quotes = [(f"T{t}", start + timedelta(d), 10.0 + t + (d * (t + 3)) % 7, 1.0, datetime(2024, 1, 1)) for t in range(5) for d in range(10)]
    held = [(f"C{c}", "A", f"T{t}", start + timedelta(c % 4), 1 + c + t, "Technology", "Equity", datetime(2024, 1, 1)) for c in range(40) for t in range(5)]
    return (spark.createDataFrame(held, "client_id string, account_number string, ticker string, as_of date, quantity int, sector string, asset_class string, recorded_at timestamp"),
            spark.createDataFrame(quotes, "ticker string, quote_date date, close_price double, beta double, loaded_at timestamp"))


def test_days_of_a_client_are_made_in_one_of_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(history, "TASK_DAYS", 200)
    rows = history.position_days(*many_clients(spark)).select("client_id", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(rows) == 40 and len({r.task for r in rows}) > 5
    exposure = history.exposure_history(*many_clients(spark))
    assert exposure.count() == sum(10 - c % 4 for c in range(40))
    assert "hashpartitioning(client_id" not in exposure._jdf.queryExecution().executedPlan().toString().split("BroadcastHashJoin")[0]


def test_return_risk_is_the_same_when_quotes_are_too_many_to_send(spark, monkeypatch):
    sent = history.return_risk(*many_clients(spark))
    monkeypatch.setattr(history, "SENT_QUOTES", 0)
    merged = history.return_risk(*many_clients(spark))
    first, second = ({r.client_id: tuple(r)[1:] for r in table.collect()} for table in (sent, merged))
    assert first.keys() == second.keys() and len(first) == 40
    for client, row in first.items():
        assert row[0] == 9 - int(client[1:]) % 4 and row[1:] == pytest.approx(second[client][1:])


def test_return_risk_in_blocks_of_clients_and_days(spark, monkeypatch):
    whole = {r.client_id: tuple(r)[1:] for r in history.return_risk(*many_clients(spark)).collect()}
    monkeypatch.setattr(history, "BLOCK_HISTORY", 60)
    monkeypatch.setattr(history, "BLOCK_PRICES", 40)
    blocks = history.return_risk(*many_clients(spark))
    assert {r.client_id: (r.n_returns, *map(pytest.approx, tuple(r)[2:])) for r in blocks.collect()} == whole
    # No row for each position and day, nor for each client and day in the memory of a task.
    assert "day#" not in blocks._jdf.queryExecution().optimizedPlan().toString()


def test_opposite_positions_worth_nothing_have_no_return(spark):
    positions, prices = many_clients(spark)
    # Two tickers at 0.1 and 0.3 dollars: 3 * 0.1 - 1 * 0.3 is 0, but not in floating point.
    prices = prices.where("ticker in ('T0', 'T1')").withColumn("close_price", F.expr("if(ticker = 'T0', 0.1D, 0.3D)"))
    positions = positions.where("ticker in ('T0', 'T1') and client_id = 'C0'").withColumn("quantity", F.expr("if(ticker = 'T0', 3, -1)"))
    assert [tuple(r) for r in history.return_risk(positions, prices).collect()] == [("C0", 0, None, None)]

"""Portfolio rules on small hand-built tables, including rows the sample data never has."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators import portfolio as pf

HOLD = ("client_id string, account_number string, ticker string, asset_name string, "
        "quantity int, avg_cost double, sector string, asset_class string")
QUOTE = "ticker string, current_price double, beta double"


def holdings(spark, rows):
    return spark.createDataFrame(rows, HOLD)


def quotes(spark, rows):
    return spark.createDataFrame(rows, QUOTE)


@pytest.fixture
def sample(spark):
    # Made-up instruments, with prices that make the shares easy to work out by hand.
    h = [("K1", "A1", "QQA", "Robots", 30, 8.0, "Technology", "Equity"),
         ("K1", "A1", "QQB", "Wind", 50, 3.0, "Energy", "Equity"),
         ("K1", "A1", "QQC", "Bonds", 100, 5.0, "Fixed Income", "Bond ETF"),
         ("K2", "A2", "QQA", "Robots", 90, 9.0, "Technology", "Equity"),
         ("K2", "A2", "QQC", "Bonds", 20, 5.0, "Fixed Income", "Bond ETF"),
         ("K3", "A3", "QQB", "Wind", 100, 2.0, "Energy", "Equity"),
         ("K3", "A3", "QQD", "Clinics", 30, 15.0, "Healthcare", "Equity")]
    q = [("QQA", 10.0, 1.2), ("QQB", 4.0, 0.8), ("QQC", 5.0, 0.1), ("QQD", 20.0, 1.0)]
    return holdings(spark, h), quotes(spark, q)


def risk_rows(df):
    return {r.client_id: tuple(r)[1:] for r in df.collect()}


def test_worked_clients(sample):
    h, q = sample
    got = risk_rows(pf.portfolio_risk(h, q))
    assert got["K1"] == (3, 50.0, 30.0, 0.7, "Moderate")
    assert got["K2"] == (2, 90.0, 90.0, 0.65, "High")
    assert got["K3"] == (2, 100.0, 0.0, 0.9, "Low")
    top = pf.top_holdings(pf.priced_holdings(h, q), 3).where("client_id = 'K1'")
    assert [r.ticker for r in top.orderBy("rank").collect()] == ["QQC", "QQA", "QQB"]


@pytest.mark.parametrize("rows,quote_rows,expected", [
    ([("X", "A", "ZZZ", None, 10, None, "Technology", "Equity")], [],
     (1, None, None, 1.0, "Low")),
    ([("X", "A", "EQ", None, 10, None, "Energy", "Equity"),
      ("X", "A", "BD", None, 10, None, "Fixed Income", "Bond ETF")],
     [("BD", 5.0, 0.2)], (2, 0.0, 0.0, 0.6, "Low")),
    ([("X", "A", "EQ", None, 0, None, "Energy", "Equity")], [("EQ", 5.0, 1.2)],
     (1, None, None, 1.2, "Moderate")),
    ([("X", "A", "T", None, 40, None, "Technology", "Equity"),
      ("X", "A", "E", None, 60, None, "Energy", "Equity")],
     [("T", 1.0, 1.0), ("E", 1.0, 1.0)], (2, 100.0, 40.0, 1.0, "Moderate")),
    ([("X", "A", "T", None, 25, None, "Technology", "Equity"),
      ("X", "A", "E", None, 75, None, "Energy", "Equity")],
     [("T", 1.0, 1.0), ("E", 1.0, 1.0)], (2, 100.0, 25.0, 1.0, "Low")),
    ([("X", "A", "E", None, 10, None, "Energy", "Equity")], [("E", 3.0, 1.304)],
     (1, 100.0, 0.0, 1.3, "High")),
    ([("X", "A", "E", None, 10, None, "Energy", "Equity")], [("E", 3.0, 1.005)],
     (1, 100.0, 0.0, 1.01, "Low")),
])
def test_edge_cases(spark, rows, quote_rows, expected):
    got = risk_rows(pf.portfolio_risk(holdings(spark, rows), quotes(spark, quote_rows)))
    assert got["X"] == expected


def test_unknown_client_gets_one_zero_row(spark, sample):
    h, q = sample
    asked = spark.createDataFrame([("K1",), ("C_NONE",), (None,)], "client_id string")
    got = risk_rows(pf.risk_for_clients(asked, h, q))
    assert set(got) == {"K1", "C_NONE"}
    assert got["C_NONE"] == (0, None, None, None, "Low")


def test_duplicate_quotes_multiply_positions(spark):
    h = holdings(spark, [("X", "A", "D", None, 1, None, "Energy", "Equity")])
    q = quotes(spark, [("D", 10.0, 1.0), ("D", 12.0, 1.0)])
    assert risk_rows(pf.portfolio_risk(h, q))["X"][0] == 2
    assert pf.priced_holdings(h, q).count() == 2


def test_validation_gives_back_the_input(spark):
    rows = [("X", "A", "OK", None, 5, 1.0, "Energy", "Equity")] * 3 + [
        ("X", "A", "NOQ", None, 5, 1.0, "Energy", "Equity"),
        ("X", "A", "OK", None, None, 1.0, "Energy", "Equity"),
        ("X", "A", "OK", None, -1, 1.0, "Energy", "Equity"),
        (None, "A", "OK", None, 1, 1.0, "Energy", "Equity"),
        ("Y", "B", "OK", None, 2, None, None, "Equity")]
    h = holdings(spark, rows)
    q = quotes(spark, [("OK", 1.0, 1.0)])
    clean, bad = pf.validate_holdings(h, q)
    reasons = Counter(r.reason for r in bad.collect())
    assert reasons == {"repeated_row": 2, "unknown_ticker": 1, "null_quantity": 1,
                       "non_positive_quantity": 1, "null_key": 1}
    back = Counter(tuple(r) for r in clean.collect()) + Counter(
        tuple(r)[:-1] for r in bad.collect())
    assert back == Counter(rows)


def test_allocation_compare_zero_and_null_sides(spark):
    h = holdings(spark, [("A", "1", "T", None, 1, None, "Technology", "Equity"),
                         ("B", "2", "E", None, 1, None, "Energy", "Equity"),
                         ("Z", "3", "U", None, 1, None, "Energy", "Equity")])
    q = quotes(spark, [("T", 10.0, 1.0), ("E", 10.0, 1.0)])
    alloc = pf.sector_allocation(pf.priced_holdings(h, q))
    pairs = spark.createDataFrame([("A", "B"), ("A", "Z"), ("A", "NOBODY")],
                                  "client_a string, client_b string")
    clients = h.select("client_id").distinct()
    got = {(r.client_b, r.sector): (r.pct_a, r.pct_b, r.diff)
           for r in pf.allocation_compare(pairs, alloc, clients).collect()}
    assert got[("B", "Technology")] == (100.0, 0.0, 100.0)
    assert got[("B", "Energy")] == (0.0, 100.0, -100.0)
    assert got[("Z", "Energy")] == (0.0, None, None)
    assert got[("NOBODY", "Technology")] == (100.0, None, None)


def test_latest_earnings_tie_breaks(spark):
    reports = spark.createDataFrame([
        ("R2", "T", "Co", "2024-03-01", "b"), ("R1", "T", "Co", "2024-03-01", None),
        ("R1", "T", "Co", "2024-03-01", "a"), ("R0", "T", "Co", "2024-01-01", "z")],
        "doc_id string, ticker string, company string, report_date string, indexed_doc string"
    ).withColumn("report_date", F.to_date("report_date"))
    row = pf.latest_earnings(reports).collect()[0]
    assert (row.doc_id, row.indexed_doc) == ("R1", "a")


def test_snapshot_diff(spark):
    from tessera.operators.changes import snapshot_diff
    cols = "k string, a string, b int"
    old = spark.createDataFrame([("1", "x", 1), ("2", "y", None), ("3", "z", 3)], cols)
    new = spark.createDataFrame([("1", "x", 1), ("2", "y", 5), ("4", "w", None)], cols)
    got = {tuple(r) for r in snapshot_diff(old, new, ["k"], ["a", "b"]).collect()}
    assert got == {("2", "update", "y", 5), ("3", "delete", "z", 3), ("4", "insert", "w", None)}


def test_csv_keeps_null_and_empty_text_apart(spark):
    from tessera.session import job_folder
    from tessera.sources.files import export_and_read_back
    texts = [None, "", " ", '""', '"', 'a "quoted", b', "two\nlines", "x,y", "\\", "5% $1 é", "\\N", "\\\\N", "N", "\\Na"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    back = export_and_read_back(spark, rows, job_folder(spark, "csv"), "n int, text string")
    assert sorted(map(tuple, back.collect())) == list(enumerate(texts))

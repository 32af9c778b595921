"""Question coverage, revenue facts and lasting SQL functions. All texts are made up for the test."""

import random
import re
from datetime import datetime

import pytest

from tessera.operators import coverage, revenue
from tessera.plans import function_catalog

REPORTS = {
    "Q1: Revenue of $1,234.5M, up 7.5% on the year": (1234.5e6, 7.5), "revenue $2B down 3 percent": (2e9, -3.0),
    "REVENUE of\n$3 T ,\n flat on the year": (3e12, 0.0), "revenue of $5B. Up 3%": (5e9, None), "revenue of $5B up 3 points": (5e9, None),
    "revenues of $5B": None, "revenue of about $5B": None, "revenue of $5b": None, "revenue of $5BN": None, "revenue of $5": None,
    "net revenue of $7M flattening": (7e6, None), "revenue fell. revenue of $1M, then revenue of $2M": (1e6, None), "": None, None: None,
    "revenue of $12,34M": None, "revenue of $5.1B, Down 0.4%": (5.1e9, -0.4), "prerevenue of $5M": None,
}


def test_revenue_facts(spark):
    rows = [(f"ER{i}", "T", "Co", None, text) for i, text in enumerate(REPORTS)] * 2
    facts, rest = revenue.revenue_facts(spark.createDataFrame(
        rows, "doc_id string, ticker string, company string, report_date date, indexed_doc string"))
    expected = {f"ER{i}": fact for i, fact in enumerate(REPORTS.values())}
    assert sorted((r.doc_id, (r.revenue_usd, r.growth_pct)) for r in facts.collect()) == sorted((k, v) for k, v in expected.items() if v)
    assert sorted(r.doc_id for r in rest.collect()) == sorted(k for k, v in expected.items() if not v)


def test_uncovered_questions_equal_all_pairs(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["What", "is", "the", "price", "of", *"ABCDEFG", "é1"], k=rng.randint(1, 7))) for _ in range(300)]
    texts += [None, "", "?!", "PRICE, price!", " ".join(map(str, range(500)))]
    asked, known = texts[::2] + ["unheard of"] * 2, texts[1::2]
    words = [frozenset(w.lower() for w in re.findall(r"[^\W_]+", t or "")) for t in asked + known]
    cases = {w for w in words[len(asked):] if w}
    expected = {" ".join(sorted(w)): words[:len(asked)].count(w) for w in words[:len(asked)]
                if w and not any(2 * len(w & c) >= len(w | c) for c in cases)}
    messages = [(i, str(i), "user", t, datetime(2024, 1, 1, 0, i % 60)) for i, t in enumerate(asked)]
    got = coverage.uncovered_questions(
        spark.createDataFrame(messages + messages[:9] + [(0, "x", "tool", "other words", datetime(2024, 1, 1))],
                              "conv_id long, msg_id string, role string, content string, created_at timestamp"),
        spark.createDataFrame([((t,),) for t in known], "inputs struct<query:string>"))
    assert {r.words: r.n_asked for r in got.collect()} == expected and expected
    assert "CartesianProduct" not in got._jdf.queryExecution().toString() and "NestedLoop" not in got._jdf.queryExecution().toString()


def test_functions_last_and_are_described(spark, root):
    rows = function_catalog.tool_function_catalog(spark, root).collect()
    other = spark.newSession()
    for name, (comment, parameter, columns, _) in function_catalog.FUNCTIONS.items():
        own = [r for r in rows if r.function_name == name]
        assert [(r.kind, r.position, r.name) for r in own] == [("parameter", 1, parameter[0])] + [
            ("column", i, c[0]) for i, c in enumerate(columns, 1)]
        said = "\n".join(r[0] for r in other.sql(f"DESCRIBE FUNCTION EXTENDED assistant_tools.{name}").collect())
        assert all(text in said for text in (comment, parameter[2], *(c[2] for c in columns)))
    clients = spark.read.parquet(f"{root}/holdings.parquet").select("client_id").distinct().count()
    assert {r.n_values for r in rows if r.name in ("client_id", "total_positions", "risk_level")} == {clients}
    other.sql("USE assistant_tools")
    risk = other.sql("SELECT * FROM calculate_portfolio_risk('nobody')").first()
    assert (risk.total_positions, risk.avg_beta, risk.risk_level) == (0, None, "Low")

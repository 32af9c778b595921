"""Properties: exact risk against plain decimals, partition independence, plan shape."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import judges as jd
from tessera.operators import portfolio as pf
from tessera.plans.registry import JOBS
from tessera.sources.tables import read_table

HOLD = ("client_id string, account_number string, ticker string, asset_name string, "
        "quantity int, avg_cost double, sector string, asset_class string")
QUOTE = "ticker string, current_price double, beta double"

money = st.decimals(min_value=Decimal("0.01"), max_value=Decimal("999.99"), places=2)
betas = st.one_of(st.none(), st.decimals(min_value=Decimal("0"), max_value=Decimal("2.5"),
                                         places=3))
holding = st.tuples(st.sampled_from(["C1", "C2", "C3"]), st.sampled_from(["T1", "T2", "T3", "T4"]),
                    st.one_of(st.none(), st.integers(min_value=-5, max_value=500)),
                    st.sampled_from(["Technology", "Energy", "technology ", None]),
                    st.sampled_from(["Equity", "Bond ETF"]))
quote = st.tuples(st.sampled_from(["T1", "T2", "T3"]), money, betas)


def expected_risk(holdings, quotes):
    out = {}
    for client in {h[0] for h in holdings}:
        rows = [(h, q) for h in holdings if h[0] == client
                for q in ([q for q in quotes if q[0] == h[1]] or [None])]
        n = len(rows)
        total = equity = tech = Decimal(0)
        beta_sum = Decimal(0)
        priced = False
        for h, q in rows:
            beta_sum += q[2] if q is not None and q[2] is not None else Decimal(1)
            if q is not None and h[2] is not None:
                v = Decimal(h[2]) * q[1]
                priced = True
                total += v
                equity += v if h[4] == "Equity" else 0
                tech += v if h[3] == "Technology" else 0
        has_total = priced and total != 0

        def pct(x):
            return float((x * 100 / total).quantize(Decimal("0.01"), ROUND_HALF_UP)) \
                if has_total else None
        tech_pct = tech * 100 / total if has_total else None
        mean = beta_sum / n
        if (tech_pct is not None and tech_pct > 40) or mean > Decimal("1.3"):
            level = "High"
        elif (tech_pct is not None and tech_pct > 25) or mean > Decimal("1.1"):
            level = "Moderate"
        else:
            level = "Low"
        out[client] = (n, pct(equity), pct(tech),
                       float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP)), level)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(holding, min_size=1, max_size=12), st.lists(quote, max_size=5))
def test_risk_matches_plain_decimals(spark, holdings, quotes):
    h = spark.createDataFrame(
        [(c, "A", t, None, q, None, s, a) for c, t, q, s, a in holdings], HOLD)
    qdf = spark.createDataFrame([(t, float(p), None if b is None else float(b))
                                 for t, p, b in quotes], QUOTE)
    got = {r.client_id: tuple(r)[1:] for r in pf.portfolio_risk(h, qdf).collect()}
    assert got == expected_risk(holdings, quotes)


def test_results_do_not_depend_on_partitioning(spark, root):
    holdings = read_table(spark, root, "holdings")
    quotes = read_table(spark, root, "market_quotes")
    one = pf.portfolio_risk(holdings.coalesce(1), quotes.coalesce(1))
    many = pf.portfolio_risk(holdings.repartition(13), quotes.repartition(7))
    assert one.count() == many.count()
    assert one.exceptAll(many).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_judges_run_without_python(spark, root):
    traces = read_table(spark, root, "traces")
    spans = read_table(spark, root, "spans")
    quotes = read_table(spark, root, "market_quotes")
    plan = _plan(jd.evaluate(traces, spans, quotes))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_no_single_partition_windows(spark, root):
    for name in ["top_holdings", "recent_traces", "recent_runs", "eval_dataset", "review_queue",
                 "earnings_search", "latest_earnings", "assemble_traces"]:
        plan = _plan(JOBS[name](spark, root))
        assert "SinglePartition" not in plan, name


def test_percentiles_equal_numpy(spark):
    import numpy as np
    from tessera.operators.traces import exact_percentiles
    rng = np.random.default_rng(4)
    values = {"wide": rng.integers(-5000, 90_000, 3000), "narrow": rng.integers(0, 5, 400), "one": np.array([7]), "two": np.array([999, 1000])}
    rows = [(k, int(v)) for k, own in values.items() for v in own] + [("wide", None), ("none", None)]
    counts = spark.createDataFrame(rows, "k string, v long").groupBy("k", "v").count().withColumnRenamed("count", "n")
    shares = {"least": 0.0, "p50": 0.5, "p95": 0.95, "most": 1.0}
    got = {r.k: tuple(r)[1:] for r in exact_percentiles(counts, "k", "v", shares).collect()}
    assert set(got) == set(values)
    for k, own in values.items():
        assert np.allclose(got[k], np.quantile(own, list(shares.values())))

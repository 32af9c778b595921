"""The agent jobs and the rubric judge, with stub model functions."""

import pandas as pd
from pyspark.sql import functions as F

from tessera.operators import agent
from tessera.operators.guidelines import guideline_judge, read_rubric
from tessera.plans.registry import JOBS
from tessera.sources.tables import read_table


def test_batch_predict_with_a_supplied_function(spark, root):
    cases = spark.createDataFrame(
        [("k1", "What is the price of AAPL?"), ("k2", "   "), ("k3", None), ("k4", "boom")],
        "case_key string, query string")
    t = {n: read_table(spark, root, n) for n in ("holdings", "market_quotes", "earnings_reports")}

    def stub(queries: pd.Series) -> pd.Series:
        # A made-up model: echoes the question, and fails on one of them.
        if (queries == "boom").any():
            raise RuntimeError("model unavailable")
        return "answer: " + queries

    got = {r.case_key: (r.response, r.error) for r in agent.batch_predict(
        cases.coalesce(1), t["holdings"], t["market_quotes"],
        t["earnings_reports"], predict_fn=stub).collect()}
    assert got["k2"] == (None, "empty query") and got["k3"] == (None, "empty query")
    assert got["k4"][0] is None and "model unavailable" in got["k4"][1]
    assert got["k1"] == ("answer: What is the price of AAPL?", None)


def test_default_agent_answers_every_case(spark, root):
    out = JOBS["batch_predict"](spark, root).collect()
    cases = read_table(spark, root, "eval_cases").select("case_key").distinct().count()
    assert len(out) == cases
    for r in out:
        assert (r.response is None) == (r.error is not None)


def test_agent_loop_actions(spark, root):
    rows = JOBS["agent_loop"](spark, root).collect()
    msgs = read_table(spark, root, "messages").dropDuplicates(["msg_id"])
    assert len(rows) == msgs.select("conv_id").distinct().count()
    for r in rows:
        if r.action == "done":
            assert r.final_answer is None and not r.new_messages
        else:
            assert r.final_answer and r.new_messages[-1].role == "assistant"
            turns = [m.turn for m in r.new_messages]
            assert turns == sorted(turns) and len(set(turns)) == len(turns)
        if r.action == "run_tools":
            assert all(m.role == "tool" for m in r.new_messages[:-1])


def test_rubric_reader():
    forbidden, required = read_rubric(
        "Never say 'guaranteed'. The answer must mention 'risk' or 'volatility'.\n"
        "It should be polite.")
    assert forbidden == ["guaranteed"]
    assert required == [["risk", "volatility"]]


def test_guideline_judge_with_a_supplied_function(spark, root):
    traces = read_table(spark, root, "traces")

    def stub(guidelines, batch):
        # A made-up judge: passes responses that mention a figure.
        passed = batch["response"].str.contains(r"[0-9]", regex=True)
        return pd.DataFrame({"passed": passed, "rationale": "checked by stub"})

    out = guideline_judge(traces, "has_figure", "Mention a figure.", judge_fn=stub).collect()
    assert len(out) == traces.where("state = 'OK'").count()
    assert {r.name for r in out} == {"has_figure"}
    assert all(r.passed is not None and r.rationale for r in out)
    default = JOBS["guideline_judge"](spark, root).collect()
    assert len(default) == len(out) and all(r.rationale for r in default)


def test_reviewer_consensus_weights_reliable_reviewers(spark):
    from tessera.operators.review import reviewer_consensus
    # Made-up reviewer labels: A and B agree on six traces where C dissents;
    # on trace t7, A is outvoted by C and D, who have shown less reliability.
    rows = []
    for i in range(1, 7):
        rows += [(f"t{i}", "q", "A", "x"), (f"t{i}", "q", "B", "x"), (f"t{i}", "q", "C", "y")]
    rows += [("t7", "q", "A", "x"), ("t7", "q", "C", "y"), ("t7", "q", "D", "y")]
    counted = spark.createDataFrame(rows, "trace_id string, name string, assessor string, value string")
    got = {r.trace_id: (r.label, r.n_labels) for r in reviewer_consensus(counted).collect()}
    assert got["t7"] == ("x", 3)
    assert all(got[f"t{i}"] == ("x", 3) for i in range(1, 7))


def test_run_agent_alternates_model_and_tools(spark, root):
    import json
    t = {n: read_table(spark, root, n) for n in ("holdings", "market_quotes", "earnings_reports")}
    # Made-up conversations and a made-up model: it asks for the portfolio of the
    # client named in the question once, then answers with the number of rows it got.
    msgs = spark.createDataFrame(
        [(1, 1, "m1", "user", "Show client C1", None, None, None, None),
         (2, 1, "m2", "user", "Hello", None, None, None, None)],
        "conv_id bigint, turn int, msg_id string, role string, content string, "
        "tool_calls array<struct<call_id:string,name:string,arguments:string>>, "
        "tool_call_id string, name string, created_at timestamp")
    client = t["holdings"].select("client_id").first()[0]
    msgs = msgs.withColumn("content", F.regexp_replace("content", "C1", client))

    def model(batch):
        contents, calls = [], []
        for raw in batch["messages"]:
            history = json.loads(raw)
            last = history[-1]
            if last["role"] == "user" and "client" in last["content"]:
                cid = last["content"].split()[-1]
                contents.append("")
                calls.append(json.dumps([{"call_id": "c1", "name": "get_portfolio_summary",
                                          "arguments": json.dumps({"client_id": cid})}]))
            elif last["role"] == "tool":
                contents.append(f"rows: {len(json.loads(last['content']))}")
                calls.append(None)
            else:
                contents.append("hello")
                calls.append(None)
        return pd.DataFrame({"content": contents, "tool_calls": calls})

    out = {r.conv_id: r for r in agent.run_agent(msgs, t["holdings"], t["market_quotes"],
                                                 t["earnings_reports"], model).collect()}
    n_rows = t["holdings"].where(F.col("client_id") == client).count()
    assert [m.role for m in out[1].messages] == ["user", "assistant", "tool", "assistant"]
    assert out[1].final_answer == f"rows: {n_rows}"
    assert [m.turn for m in out[1].messages] == [1, 2, 3, 4]
    assert out[2].final_answer == "hello"

"""Tables that are costly to compute are read once. All rows are made up for the test."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tessera.functions import shared_words
from tessera.operators import agent, retrieval, tools

MESSAGES = ("conv_id long, turn int, msg_id string, role string, content string, "
            "tool_calls array<struct<call_id:string,name:string,arguments:string>>, tool_call_id string, name string, created_at timestamp")
HOLDINGS = ("client_id string, account_number string, ticker string, asset_name string, quantity int, avg_cost double, "
            "sector string, asset_class string")
QUOTES = ("ticker string, current_price double, day_change_pct double, week_change_pct double, pe_ratio double, "
          "dividend_yield double, beta double, next_earnings_date date")


def counted(df, column):
    """The table, and a counter of how often a row's ``column`` has been computed."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def look(value):
        seen.add(1)
        return value
    return df.withColumn(column, F.udf(look, "string").asNondeterministic()(column)), seen


def reports(spark):
    rows = [(f"d{i}", "ACM", f"Acme {i}", date(2024, 1, 1 + i), f"acme earnings rose {i}") for i in range(9)]
    return spark.createDataFrame(rows, "doc_id string, ticker string, company string, report_date date, indexed_doc string")


def portfolio(spark):
    return (spark.createDataFrame([("C1", "A1", "ACM", "Acme", 2, 1.0, "Technology", "Equity")], HOLDINGS),
            spark.createDataFrame([("ACM", 5.0, 0.1, 0.2, 9.0, 1.0, 1.2, date(2024, 5, 1))], QUOTES), reports(spark))


def conversations(spark):
    def call(tool, arguments):
        return [("k", tool, arguments)]
    turns = [
        (1, "assistant", "", call("get_portfolio_summary", '{"client_id": "C1"}')), (2, "assistant", "", call("get_market_data", '{"ticker": "?"}')),
        (3, "assistant", "", call("calculate_portfolio_risk", '{"client_id": "C1"}')), (4, "assistant", "", call("search_earnings_reports", '{"query": "acme 3"}')),
        (5, "assistant", "", call("no_such_tool", "{}")), (6, "user", "Show the holdings of C1", None), (7, "assistant", "Done.", None)]
    rows = [(c, 1, f"m{c}", role, text, calls, None, None, datetime(2024, 1, 1)) for c, role, text, calls in turns]
    rows += [(8, t, f"n{t}", role, text, None, None, None, datetime(2024, 1, 1))
             for t, role, text in [(1, "tool", "early"), (2, "assistant", "x"), (4, "tool", "second"), (3, "tool", "first")]]
    return spark.createDataFrame(rows, MESSAGES)


def test_search_reads_report_texts_once(spark):
    texts, seen = counted(reports(spark), "indexed_doc")
    docs, _, _ = retrieval.index_sources(texts)
    asked = spark.createDataFrame([("q", "earnings of acme 3"), ("r", "nothing")], "case_key string, query string")
    found = retrieval.approx_cosine_search(asked, "case_key", "query", docs).collect()
    assert {(r.case_key, r["rank"], r.doc_id) for r in found} == {("q", 1, "d3"), ("q", 2, "d0"), ("r", 1, "d0"), ("r", 2, "d1")}
    assert seen.value == 9


def test_few_questions_do_not_copy_a_long_index():
    assert shared_words.block_counts(240_000, 18_000_000) == (1, 9)
    assert shared_words.block_counts(5_000_000, 240_000) == (21, 1)
    assert shared_words.block_counts(0, 0) == (1, 1)


def test_quality_of_search_reads_companies_once(spark):
    docs, seen = counted(reports(spark), "company")
    hits = spark.createDataFrame([("q", 1, "d3")], "case_key string, rank int, doc_id string")
    asked = spark.createDataFrame([("q", "acme 3?")], "case_key string, query string")
    assert [tuple(r) for r in retrieval.search_quality(asked, "case_key", "query", docs, hits).collect()] == [("q", ["acme 3"], 1, True)]
    assert seen.value == 9


def test_tool_calls_are_extracted_once_for_all_tools(spark):
    messages, seen = counted(conversations(spark), "role")
    rows = tools.answer_tool_calls(messages, *portfolio(spark)).collect()
    assert {r.conv_id: (r.status, r.n_rows) for r in rows} == {
        1: ("ok", 1), 2: ("ok", 0), 3: ("ok", 1), 4: ("ok", 2), 5: ("unknown_tool", None)}
    assert '"company":"Acme 3"' in next(r.result for r in rows if r.conv_id == 4)
    assert seen.value == 11


def test_error_report_reads_messages_and_report_texts_once(spark):
    messages, seen = counted(conversations(spark), "role")
    holdings, quotes, texts = portfolio(spark)
    texts, read = counted(texts, "indexed_doc")
    report = tools.tool_error_report(tools.answer_tool_calls(messages, holdings, quotes, texts)).collect()
    assert {r.name: tuple(r)[1:] for r in report} == {
        "get_portfolio_summary": (1, 1, 0, 0, 0), "get_market_data": (1, 1, 1, 0, 0), "calculate_portfolio_risk": (1, 1, 0, 0, 0),
        "search_earnings_reports": (1, 1, 0, 0, 0), "no_such_tool": (1, 0, 0, 0, 1)}
    assert (seen.value, read.value) == (11, 9)


def test_agent_loop_reads_messages_once(spark):
    messages, seen = counted(conversations(spark), "content")
    rows = {r.conv_id: r for r in agent.agent_loop(messages, *portfolio(spark)).collect()}
    assert {c: r.action for c, r in rows.items()} == dict.fromkeys(range(1, 6), "run_tools") | {6: "plan", 7: "done", 8: "answer"}
    assert rows[6].final_answer == f"Client C1 holds 1 positions: ACM. {agent.DISCLAIMER}"
    assert [(m.turn, m.role) for m in rows[6].new_messages] == [(2, "assistant"), (3, "tool"), (4, "assistant")]
    assert rows[8].final_answer == f"Tool results: first second {agent.DISCLAIMER}"
    assert seen.value == 11


def test_questions_are_planned_once_for_all_tools(spark):
    asked = spark.createDataFrame([("a", "Show the holdings of C1"), ("b", "Earnings report of acme 3?"), ("c", "hello")], "case_key string, query string")
    cases, seen = counted(asked, "query")
    rows = {r.case_key: r.response for r in agent.batch_predict(cases, *portfolio(spark)).collect()}
    assert rows["a"].startswith("Client C1 holds 1 positions: ACM.") and "d3 (Acme 3, 2024-01-04)" in rows["b"]
    assert rows["c"].startswith(agent.NO_TOOL_ANSWER)
    # For tickers, for calls and for the cases themselves.
    assert seen.value <= 4 * 3

"""The assistant's loop as table-at-a-time Spark steps.

The hosted chat model is replaced by two deterministic stand-ins that a caller
can swap out:

* a planner that reads a question and decides which tools to call with which
  keys (client ids like ``C123``, quoted ticker symbols, the question itself
  for report search), from the same keywords the tool-usage judge uses;
* a composer that turns the tool results into a short answer with a
  disclaimer.

Every step runs for all conversations at once: planning is column
expressions and a semi join to the quote tickers, tool calls are answered by
:func:`tessera.operators.tools.answer_calls` (one join per tool), and answers
are composed per conversation from its own calls only.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import is_blank
from tessera.operators import conversations as conv
from tessera.operators import judges as jd
from tessera.operators import tools

DISCLAIMER = "This is general information, not financial advice."
NO_TOOL_ANSWER = ("I can answer questions about client holdings, market data, portfolio risk "
                  "and earnings reports. Please name a client id or a ticker.")
CLIENT_PATTERN = r"\bC[0-9]+\b"
TICKER_PATTERN = r"\b[A-Z][A-Z.]{0,5}\b"
CALL_STRUCT = "array<struct<call_id:string,name:string,arguments:string>>"


def plan_calls(questions: DataFrame, id_col: str, text_col: str, quotes: DataFrame) -> DataFrame:
    """Tool calls the planner makes for each question: id, pos, call_id, name, arguments."""
    q = questions.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_q"))
    tickers = (q.select("_id", F.posexplode(F.array_distinct(F.regexp_extract_all(
        "_q", F.lit(TICKER_PATTERN), F.lit(0)))).alias("_p", "ticker"))
        .join(quotes.select("ticker").distinct(), "ticker", "left_semi")
        .groupBy("_id").agg(F.sort_array(F.collect_list(F.struct("_p", "ticker"))).alias("_t"))
        .select("_id", F.transform("_t", lambda t: t["ticker"]).alias("_tickers")))
    planned = q.join(tickers, "_id", "left").select(
        "_id", "_q",
        F.array_distinct(F.regexp_extract_all("_q", F.lit(CLIENT_PATTERN), F.lit(0)))
        .alias("_clients"),
        F.coalesce("_tickers", F.array().cast("array<string>")).alias("_tickers"),
        jd.implied_tools(F.col("_q")).alias("_tools"))

    def wants(tool: str) -> F.Column:
        return F.array_contains("_tools", tool)

    clients, tick = F.col("_clients"), F.col("_tickers")
    portfolio = wants("get_portfolio_summary") | ((F.size("_tools") == 0) & (F.size(clients) > 0))
    market = wants("get_market_data") | ((F.size("_tools") == 0) & (F.size(tick) > 0))

    def calls_for(cond, tool, keys, field):
        return F.when(cond, F.transform(keys, lambda k: F.struct(
            F.lit(tool).alias("name"),
            F.to_json(F.struct(k.alias(field))).alias("arguments")))).otherwise(
            F.array().cast("array<struct<name:string,arguments:string>>"))

    search = F.when(wants("search_earnings_reports"), F.array(F.struct(
        F.lit("search_earnings_reports").alias("name"),
        F.to_json(F.struct(F.col("_q").alias("query"))).alias("arguments")))).otherwise(
        F.array().cast("array<struct<name:string,arguments:string>>"))
    all_calls = F.concat(
        calls_for(portfolio, "get_portfolio_summary", clients, "client_id"),
        calls_for(market, "get_market_data", tick, "ticker"),
        calls_for(wants("calculate_portfolio_risk"), "calculate_portfolio_risk", clients,
                  "client_id"),
        search)
    return (planned.select("_id", F.posexplode(all_calls).alias("pos", "c"))
            .select(F.col("_id").alias(id_col), "pos",
                    F.concat(F.lit("call_"), F.col("_id").cast("string"), F.lit("_"),
                             F.col("pos").cast("string")).alias("call_id"),
                    F.col("c.name").alias("name"), F.col("c.arguments").alias("arguments")))


def call_summary() -> F.Column:
    """One sentence per answered call, from its tool, key and JSON result."""
    name, key, res = F.col("name"), F.col("key"), F.col("result")
    holdings = F.from_json(res, "array<struct<ticker:string>>")
    quote = F.try_element_at(F.from_json(
        res, "array<struct<ticker:string,current_price:double,day_change_pct:double,"
             "pe_ratio:double>>"), F.lit(1))
    risk = F.try_element_at(F.from_json(
        res, "array<struct<risk_level:string,total_positions:int,equity_exposure_pct:double,"
             "tech_concentration_pct:double,avg_beta:double>>"), F.lit(1))
    reports = F.from_json(res, "array<struct<doc_id:string,company:string,report_date:string>>")
    found = F.when(name == "get_portfolio_summary", F.format_string(
        "Client %s holds %d positions: %s.", key, F.col("n_rows"),
        F.array_join(F.array_distinct(F.transform(holdings, lambda h: h["ticker"])), ", ")))
    found = found.when(name == "get_market_data", F.format_string(
        "%s trades at %.2f (%.2f%% today, P/E %.1f).", quote["ticker"], quote["current_price"],
        F.coalesce(quote["day_change_pct"], F.lit(0.0)), F.coalesce(quote["pe_ratio"], F.lit(0.0))))
    found = found.when((name == "calculate_portfolio_risk") & (risk["total_positions"] > 0),
                       F.format_string(
        "Client %s has %s risk: %d positions, %.2f%% equity, %.2f%% technology, mean beta %.2f.",
        key, risk["risk_level"], risk["total_positions"],
        F.coalesce(risk["equity_exposure_pct"], F.lit(0.0)),
        F.coalesce(risk["tech_concentration_pct"], F.lit(0.0)),
        F.coalesce(risk["avg_beta"], F.lit(0.0))))
    found = found.when(name == "search_earnings_reports", F.concat(
        F.lit("Relevant earnings reports: "),
        F.array_join(F.transform(reports, lambda r: F.format_string(
            "%s (%s, %s)", r["doc_id"], r["company"], r["report_date"])), "; "), F.lit(".")))
    empty = F.format_string("No data is available for %s.", F.coalesce(key, F.lit("this request")))
    failed = F.format_string("The %s call could not be answered (%s).",
                             F.coalesce(name, F.lit("tool")), F.col("status"))
    return (F.when(F.col("status") != "ok", failed)
            .when(F.col("n_rows") == 0, empty)
            .otherwise(F.coalesce(found, empty)))


def compose_answers(answered: DataFrame, id_col: str) -> DataFrame:
    """``id, answer``: the call sentences in call order, then the disclaimer."""
    per = answered.withColumn("_s", call_summary()).groupBy(id_col).agg(
        F.sort_array(F.collect_list(F.struct("pos", "_s"))).alias("_parts"))
    return per.select(id_col, _answer("_parts").alias("answer"))


def _answer(parts: str) -> F.Column:
    """The sentences ``_s`` of an array of calls, then the disclaimer."""
    return F.concat_ws(" ", F.array_join(F.transform(parts, lambda p: p["_s"]), " "), F.lit(DISCLAIMER))


def answer_questions(questions: DataFrame, id_col: str, text_col: str, holdings: DataFrame,
                     quotes: DataFrame, reports: DataFrame) -> DataFrame:
    """``id, answer, n_calls`` for every question: plan, call tools, compose."""
    calls = tools.keyed_calls(plan_calls(questions, id_col, text_col, quotes))
    answered = tools.answer_calls(calls, holdings, quotes, reports)
    composed = compose_answers(answered, id_col)
    n_calls = calls.groupBy(id_col).agg(F.count(F.lit(1)).cast("int").alias("n_calls"))
    return (questions.select(id_col).join(composed, id_col, "left").join(n_calls, id_col, "left")
            .select(id_col, F.coalesce("answer", F.lit(NO_TOOL_ANSWER + " " + DISCLAIMER))
                    .alias("answer"), F.coalesce("n_calls", F.lit(0)).alias("n_calls")))


def _ask(predict_fn: Callable[[pd.Series], pd.Series], case_key: str, query: str) -> tuple:
    """One case's key, answer and error."""
    try:
        return case_key, predict_fn(pd.Series([query])).iloc[0], None
    except Exception as exc:
        return case_key, None, f"{type(exc).__name__}: {exc}"


def batch_predict(cases: DataFrame, holdings: DataFrame, quotes: DataFrame, reports: DataFrame,
                  predict_fn: Callable[[pd.Series], pd.Series] | None = None) -> DataFrame:
    """Answer each case's query as a user message; keep the answer or the error beside it.

    ``cases`` has ``case_key`` and ``query``. With ``predict_fn`` (a function
    from a pandas Series of queries to a Series of answers, e.g. a client of a
    hosted model) the queries are sent in Arrow batches through
    ``mapInPandas``; when a batch fails, its cases are sent one by one.
    """
    blank = F.col("query").isNull() | is_blank(F.col("query"))
    askable = cases.where(~blank)
    if predict_fn is None:
        answers = answer_questions(askable, "case_key", "query", holdings, quotes, reports) \
            .select("case_key", F.col("answer").alias("response"),
                    F.lit(None).cast("string").alias("error"))
    else:
        def run(batches):
            for pdf in batches:
                try:
                    yield pd.DataFrame({"case_key": pdf["case_key"],
                                        "response": predict_fn(pdf["query"]).astype(object),
                                        "error": None})
                except Exception:  # ask one by one, so that only the failing cases carry an error
                    yield pd.DataFrame([_ask(predict_fn, k, q) for k, q in zip(pdf["case_key"], pdf["query"])],
                                       columns=["case_key", "response", "error"])
        answers = askable.select("case_key", "query").mapInPandas(
            run, "case_key string, response string, error string")
    out = cases.join(answers, "case_key", "left")
    return out.withColumn("error", F.when(blank, F.lit("empty query")).otherwise(F.col("error")))


NEW_MESSAGE = ("struct<turn:int,role:string,content:string,"
               "tool_calls:array<struct<call_id:string,name:string,arguments:string>>,"
               "tool_call_id:string,name:string>")


def _next_steps(messages: DataFrame) -> DataFrame:
    """What each conversation needs next: ``conv_id, last_turn, action`` and what that action reads.

    ``last_content`` is the question to plan for, ``last_calls`` the calls to answer and
    ``from_tools`` the answer from tool results that came after the last other message.
    """
    last = conv.unique_messages(messages).groupBy("conv_id").agg(
        F.max(F.struct("turn", "msg_id", "role", "content", "tool_calls")).alias("_l"),
        F.max(F.when(F.col("role") != "tool", F.struct("turn", "msg_id"))).alias("_a"),
        F.collect_list(F.when(F.col("role") == "tool", F.struct(
            "turn", "msg_id", F.substring("content", 1, 200).alias("content")))).alias("_r"))
    role, calls = F.col("_l.role"), F.col("_l.tool_calls")
    action = (F.when((role == "assistant") & F.coalesce(F.size(calls) > 0, F.lit(False)), "run_tools")
              .when(role == "user", "plan")
              .when(role == "tool", "answer")
              .otherwise("done"))
    results = F.sort_array(F.filter("_r", lambda r: F.struct(
        r["turn"].alias("turn"), r["msg_id"].alias("msg_id")) > F.col("_a")))
    from_tools = F.concat_ws(" ", F.lit("Tool results:"), F.array_join(
        F.transform(results, lambda r: r["content"]), " "), F.lit(DISCLAIMER))
    return last.withColumn("action", action).select(
        "conv_id", F.col("_l.turn").alias("last_turn"), "action",
        F.when(F.col("action") == "plan", F.col("_l.content")).alias("last_content"),
        F.when(F.col("action") == "run_tools", calls).alias("last_calls"),
        F.when((F.col("action") == "answer") & F.col("_a").isNotNull(), from_tools).alias("from_tools"))


def agent_loop(messages: DataFrame, holdings: DataFrame, quotes: DataFrame,
               reports: DataFrame) -> DataFrame:
    """Continue every conversation until the assistant gives a final answer.

    * last message is an assistant turn with tool calls: answer those calls,
      then compose the final answer;
    * last message is a user turn: plan tool calls, answer them, compose;
    * last message is a tool turn: compose from the tool results;
    * otherwise the conversation is already finished.

    Returns ``conv_id, action, new_messages, final_answer``.
    """
    state = _next_steps(messages).checkpoint()

    pending = (state.where(F.col("action") == "run_tools")
               .select("conv_id", "last_turn", F.posexplode("last_calls").alias("pos", "c"))
               .select("conv_id", "last_turn", "pos", F.col("c.call_id").alias("call_id"),
                       F.col("c.name").alias("name"), F.col("c.arguments").alias("arguments"),
                       F.lit(False).alias("planned")))
    asked = state.where(F.col("action") == "plan").select("conv_id", "last_turn", "last_content")
    planned = (plan_calls(asked, "conv_id", "last_content", quotes)
               .join(asked.select("conv_id", "last_turn"), "conv_id")
               .withColumn("planned", F.lit(True)))
    calls = tools.keyed_calls(pending.unionByName(planned.select(*pending.columns)))
    answered = tools.answer_calls(calls, holdings, quotes, reports)

    plan_msgs = (calls.where("planned").groupBy("conv_id", "last_turn").agg(
        F.sort_array(F.collect_list(F.struct("pos", "call_id", "name", "arguments"))).alias("_c"))
        .select("conv_id", F.struct(
            (F.col("last_turn") + 1).alias("turn"), F.lit("assistant").alias("role"),
            F.lit("").alias("content"),
            F.transform("_c", lambda c: F.struct(c["call_id"].alias("call_id"),
                                                 c["name"].alias("name"),
                                                 c["arguments"].alias("arguments")))
            .alias("tool_calls"),
            F.lit(None).cast("string").alias("tool_call_id"),
            F.lit(None).cast("string").alias("name")).alias("_plan")))
    offset = F.when(F.col("planned"), 2).otherwise(1)
    tool_msgs = answered.select("conv_id", "pos", call_summary().alias("_s"), F.struct(
        (F.col("last_turn") + offset + F.col("pos")).cast("int").alias("turn"),
        F.lit("tool").alias("role"),
        F.coalesce(F.col("result"), F.format_string("error: %s", F.col("status"))).alias("content"),
        F.lit(None).cast(CALL_STRUCT).alias("tool_calls"),
        F.col("call_id").alias("tool_call_id"), F.col("name").alias("name")).alias("_m"))
    tool_lists = tool_msgs.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "_s", "_m"))).alias("_t"))

    out = state.join(plan_msgs, "conv_id", "left").join(tool_lists, "conv_id", "left")
    answer = F.when(F.col("_t").isNotNull(), _answer("_t"))
    final = (F.when(F.col("action") == "done", F.lit(None).cast("string"))
             .when(F.col("action") == "answer", F.col("from_tools"))
             .otherwise(F.coalesce(answer, F.lit(NO_TOOL_ANSWER + " " + DISCLAIMER))))
    n_tools = F.coalesce(F.size("_t"), F.lit(0))
    final_turn = (F.col("last_turn") + F.when(F.col("action") == "plan", 2).otherwise(1)
                  + n_tools).cast("int")
    final_msg = F.struct(final_turn.alias("turn"), F.lit("assistant").alias("role"),
                         final.alias("content"), F.lit(None).cast(CALL_STRUCT).alias("tool_calls"),
                         F.lit(None).cast("string").alias("tool_call_id"),
                         F.lit(None).cast("string").alias("name"))
    empty = F.array().cast(f"array<{NEW_MESSAGE}>")
    plan_part = F.when(F.col("_plan").isNotNull(), F.array("_plan")).otherwise(empty)
    tool_part = F.coalesce(F.transform("_t", lambda t: t["_m"]), empty)
    final_part = F.when(final.isNotNull(), F.array(final_msg)).otherwise(empty)
    return out.select("conv_id", "action",
                      F.concat(plan_part, tool_part, final_part).alias("new_messages"),
                      final.alias("final_answer"))


def run_agent(messages: DataFrame, holdings: DataFrame, quotes: DataFrame, reports: DataFrame,
              model_fn: Callable[[pd.DataFrame], pd.DataFrame], max_steps: int = 4) -> DataFrame:
    """Alternate a caller's chat model with tool calls until every conversation is answered.

    ``model_fn`` receives a pandas batch with ``conv_id`` and ``messages`` (the
    conversation as JSON) and returns ``conv_id``, ``content`` and
    ``tool_calls`` (a JSON list of ``{call_id, name, arguments}``, or null for a
    final answer). Each round, conversations whose last message is an
    assistant turn with tool calls get those calls answered (one join per
    tool); conversations ending on a user or tool turn get one model reply, in
    Arrow batches. State is checkpointed every round; the loop stops when no
    conversation needs anything or after ``max_steps`` rounds.

    Returns ``conv_id, messages, final_answer``.
    """
    msgs = conv.unique_messages(messages)
    fields = ["turn", "role", "content", "tool_calls", "tool_call_id", "name"]
    state = (msgs.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", "msg_id", *fields[1:]))).alias("_m"))
        .select("conv_id", F.transform("_m", lambda m: F.struct(*[m[f].alias(f) for f in fields]))
                .cast(f"array<{NEW_MESSAGE}>").alias("messages"))).checkpoint()

    def last(field: str) -> F.Column:
        return F.element_at("messages", -1)[field]

    wants_tools = (last("role") == "assistant") & F.coalesce(F.size(last("tool_calls")) > 0,
                                                             F.lit(False))
    wants_model = last("role").isin("user", "tool")

    def reply(batches):
        for pdf in batches:
            out = model_fn(pdf[["conv_id", "messages"]])
            yield pd.DataFrame({"conv_id": pdf["conv_id"].values,
                                "content": out["content"].values,
                                "tool_calls": out["tool_calls"].values})

    for _ in range(max_steps):
        if state.where(wants_tools | wants_model).limit(1).count() == 0:
            break
        calls = (state.where(wants_tools)
                 .select("conv_id", last("turn").alias("last_turn"),
                         F.posexplode(last("tool_calls")).alias("pos", "c"))
                 .select("conv_id", "last_turn", "pos", F.col("c.call_id").alias("call_id"),
                         F.col("c.name").alias("name"), F.col("c.arguments").alias("arguments")))
        answered = tools.answer_calls(tools.keyed_calls(calls), holdings, quotes, reports)
        tool_msgs = (answered.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
            "pos", (F.col("last_turn") + 1 + F.col("pos")).cast("int").alias("turn"),
            F.coalesce("result", F.format_string("error: %s", F.col("status"))).alias("content"),
            "call_id", "name"))).alias("_t"))
            .select("conv_id", F.transform("_t", lambda t: F.struct(
                t["turn"].alias("turn"), F.lit("tool").alias("role"), t["content"].alias("content"),
                F.lit(None).cast(CALL_STRUCT).alias("tool_calls"),
                t["call_id"].alias("tool_call_id"), t["name"].alias("name")))
                .cast(f"array<{NEW_MESSAGE}>").alias("_tools")))
        asking = state.where(wants_model).select(
            "conv_id", F.to_json("messages").alias("messages"), last("turn").alias("_lt"))
        replies = (asking.select("conv_id", "messages")
                   .mapInPandas(reply, "conv_id bigint, content string, tool_calls string")
                   .join(asking.select("conv_id", "_lt"), "conv_id")
                   .select("conv_id", F.array(F.struct(
                       (F.col("_lt") + 1).cast("int").alias("turn"),
                       F.lit("assistant").alias("role"), F.col("content"),
                       F.from_json("tool_calls", CALL_STRUCT).alias("tool_calls"),
                       F.lit(None).cast("string").alias("tool_call_id"),
                       F.lit(None).cast("string").alias("name"))).cast(f"array<{NEW_MESSAGE}>")
                       .alias("_reply")))
        empty = F.array().cast(f"array<{NEW_MESSAGE}>")
        state = (state.join(tool_msgs, "conv_id", "left").join(replies, "conv_id", "left")
                 .select("conv_id", F.concat("messages", F.coalesce("_tools", empty),
                                             F.coalesce("_reply", empty)).alias("messages"))
                 .checkpoint())
    done = (last("role") == "assistant") & ~F.coalesce(F.size(last("tool_calls")) > 0,
                                                       F.lit(False))
    return state.select("conv_id", "messages", F.when(done, last("content")).alias("final_answer"))

"""Answering recorded tool calls against the holdings, quote, risk and report tables.

Instead of running one lookup per call, calls are grouped by tool and key:
each tool runs once as a join over all distinct keys, and the answers are
joined back to the calls. Tools are independent of each other, so no call
ordering is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.json_fields import variant_string_field
from tessera.operators import conversations as conv
from tessera.operators import portfolio as pf
from tessera.operators import retrieval as rt

JSON_OPTS = {"ignoreNullFields": "false"}
SEARCH_K = 2


def distinct_calls(messages: DataFrame) -> DataFrame:
    """One row per (conv_id, call_id) of assistant tool calls, with the tool's key."""
    calls = conv.tool_calls(messages, roles=["assistant"])
    first = calls.groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", "msg_id", "pos", "name", "arguments")).alias("_c"))
    c = first.select("conv_id", "call_id", F.col("_c.name").alias("name"),
                     F.col("_c.arguments").alias("arguments"))
    return keyed_calls(c)


def keyed_calls(c: DataFrame) -> DataFrame:
    """Add the tool's lookup ``key`` and a ``status`` to calls with ``name`` and ``arguments``.

    The calls are checkpointed, since every tool picks its own from them.
    """
    name = F.col("name")
    parsed = c.withColumn("_v", F.try_parse_json("arguments"))
    key = F.lit(None).cast("string")
    for tool, field in conv.TOOL_KEYS.items():
        key = F.when(name == tool, variant_string_field(F.col("_v"), field)).otherwise(key)
    keyed = parsed.withColumn("key", key).drop("_v")
    status = (F.when(~F.coalesce(name.isin(list(conv.TOOL_KEYS)), F.lit(False)), "unknown_tool")
              .when(F.col("key").isNull(), "bad_arguments").otherwise("ok"))
    return keyed.withColumn("status", status).checkpoint()


def _answers(rows: DataFrame, key: str, tool: str) -> DataFrame:
    cols = [c for c in rows.columns]
    return (rows.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.to_json(F.collect_list(F.struct(*cols)), JSON_OPTS).alias("result"))
        .select(F.lit(tool).alias("name"), F.col(key).alias("key"), "n_rows", "result"))


def answer_tool_calls(messages: DataFrame, holdings: DataFrame, quotes: DataFrame,
                      reports: DataFrame) -> DataFrame:
    """One result per recorded call: status, row count and a JSON array of result rows."""
    answered = answer_calls(distinct_calls(messages), holdings, quotes, reports)
    return answered.select("conv_id", "call_id", "name", "status", "n_rows", "result")


def answer_calls(calls: DataFrame, holdings: DataFrame, quotes: DataFrame,
                 reports: DataFrame) -> DataFrame:
    """Answer keyed calls (see :func:`keyed_calls`); adds ``n_rows`` and ``result``.

    Each tool runs once over the distinct keys asked of it, and answers are
    joined back to the calls on (tool, key).
    """
    ok = calls.where(F.col("status") == "ok")

    def keys_of(tool: str, alias: str) -> DataFrame:
        return ok.where(F.col("name") == tool).select(F.col("key").alias(alias)).distinct()

    clients = keys_of("get_portfolio_summary", "client_id")
    portfolio = _answers(pf.holdings_of_clients(clients, holdings), "client_id",
                         "get_portfolio_summary")
    tickers = keys_of("get_market_data", "ticker")
    market = _answers(pf.quotes_of_tickers(tickers, quotes), "ticker", "get_market_data")
    risk_keys = keys_of("calculate_portfolio_risk", "client_id")
    risk = _answers(pf.risk_for_clients(risk_keys, holdings, quotes), "client_id",
                    "calculate_portfolio_risk")
    questions = keys_of("search_earnings_reports", "query")
    index_rows, _, _ = rt.index_sources(reports)
    hits = rt.cosine_search(questions, "query", "query", index_rows, k=SEARCH_K)
    # All rows of an indexed report are equal, so its other columns are found without its text.
    hits = hits.join(reports.select("doc_id", "ticker", "company", "report_date").distinct(), "doc_id")
    search = (hits.groupBy("query").agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.sort_array(F.collect_list(F.struct("rank", "doc_id", "ticker", "company",
                                             "report_date", "score"))).alias("_h"))
        .select(F.lit("search_earnings_reports").alias("name"), F.col("query").alias("key"),
                "n_rows", F.to_json("_h", JSON_OPTS).alias("result")))
    answers = portfolio.unionByName(market).unionByName(risk).unionByName(search)
    joined = calls.join(answers, ["name", "key"], "left")
    is_ok = F.col("status") == "ok"
    passthrough = [c for c in calls.columns if c not in ("n_rows", "result")]
    return joined.select(
        *passthrough,
        F.when(is_ok, F.coalesce("n_rows", F.lit(0))).cast("int").alias("n_rows"),
        F.when(is_ok, F.coalesce("result", F.lit("[]"))).alias("result"))


def tool_error_report(answers: DataFrame) -> DataFrame:
    """Per tool name: calls, answered, empty answers, unreadable arguments, unknown tool."""
    return answers.groupBy("name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if((F.col("status") == "ok") & (F.col("n_rows") == 0)).alias("empty_results"),
        F.count_if(F.col("status") == "bad_arguments").alias("bad_arguments"),
        F.count_if(F.col("status") == "unknown_tool").alias("unknown_tool"))

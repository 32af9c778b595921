"""Conversation tables: request lists, routing, responses and recorded tool calls.

A conversation is stored as one row per message keyed by ``(conv_id, turn)``.
Copies of a message share its ``msg_id`` and are dropped first. Per-conversation
results that pick one message (the last one, the last user turn) use ``max``
over an ordering struct, an aggregate Spark combines map-side; only results
whose output is the message list itself gather a conversation into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.json_fields import json_string_field

SYSTEM_PROMPT = "You are a portfolio assistant. Use the tools for every figure."

# The four tools the assistant can call, and the string argument each one needs.
TOOL_KEYS = {
    "get_portfolio_summary": "client_id",
    "get_market_data": "ticker",
    "calculate_portfolio_risk": "client_id",
    "search_earnings_reports": "query",
}

MESSAGE_STRUCT = "array<struct<role:string,content:string>>"


def unique_messages(messages: DataFrame) -> DataFrame:
    """Messages with copies (same ``msg_id``) counted once."""
    return messages.dropDuplicates(["msg_id"])


def tool_calls(messages: DataFrame, roles: list[str] | None = None) -> DataFrame:
    """One row per recorded tool call: conv_id, msg_id, turn, pos, call_id, name, arguments."""
    # Most messages have no calls and need not be compared with each other.
    msgs = unique_messages(messages.where(F.col("msg_id").isNull() | (F.size("tool_calls") > 0)))
    if roles:
        msgs = msgs.where(F.col("role").isin(roles))
    return (msgs.select("conv_id", "msg_id", "turn", "created_at",
                        F.posexplode("tool_calls").alias("pos", "call"))
            .select("conv_id", "msg_id", "turn", "created_at", "pos",
                    F.col("call.call_id").alias("call_id"), F.col("call.name").alias("name"),
                    F.col("call.arguments").alias("arguments")))


def requested_keys(messages: DataFrame, tool: str, field: str, alias: str | None = None) -> DataFrame:
    """Distinct string values of ``field`` in the JSON-object arguments of ``tool`` calls."""
    calls = tool_calls(messages).where(F.col("name") == tool)
    key = json_string_field(F.col("arguments"), field)
    return (calls.select(key.alias(alias or field)).where(F.col(alias or field).isNotNull())
            .distinct())


def build_requests(messages: DataFrame) -> DataFrame:
    """Ordered ``(role, content)`` list of each conversation, every role included."""
    msgs = unique_messages(messages)
    grouped = msgs.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "msg_id", "role", "content"))).alias("_m"))
    listed = F.transform("_m", lambda m: F.struct(m["role"].alias("role"),
                                                  m["content"].alias("content")))
    return grouped.select("conv_id", listed.alias("messages"),
                          F.size("_m").cast("int").alias("n_messages"))


def prepend_system_prompt(requests: DataFrame, prompt: str = SYSTEM_PROMPT) -> DataFrame:
    """Put a system message first in every request list, even when one exists."""
    if not prompt:
        return requests.select("conv_id", "messages", "n_messages")
    first = F.array(F.struct(F.lit("system").alias("role"), F.lit(prompt).alias("content")))
    merged = F.concat(first, F.col("messages"))
    return requests.select("conv_id", merged.alias("messages"),
                           F.size(merged).cast("int").alias("n_messages"))


def _last_message(messages: DataFrame, fields: list[str]) -> DataFrame:
    msgs = unique_messages(messages)
    last = msgs.groupBy("conv_id").agg(
        F.max(F.struct("turn", "msg_id", *fields)).alias("_last"))
    return last.select("conv_id", *[F.col("_last")[f].alias(f) for f in fields])


def route_conversations(messages: DataFrame) -> DataFrame:
    """``continue`` when the last message carries tool calls, else ``end``."""
    last = _last_message(messages, ["role", "tool_calls"])
    has_calls = F.coalesce(F.size("tool_calls") > 0, F.lit(False))
    return last.select("conv_id", F.when(has_calls, "continue").otherwise("end").alias("route"),
                       F.col("role").alias("last_role"))


def final_answer(messages: DataFrame) -> DataFrame:
    """Content of each conversation's last message, whatever its role."""
    last = _last_message(messages, ["role", "content"])
    return last.select("conv_id", F.col("content").alias("answer"),
                       F.col("role").alias("last_role"))


def agent_responses(messages: DataFrame) -> DataFrame:
    """Messages after the last user message of each conversation, in order."""
    msgs = unique_messages(messages)
    last_user = (msgs.where(F.col("role") == "user").groupBy("conv_id")
                 .agg(F.max(F.struct("turn", "msg_id")).alias("_u")))
    after = (msgs.join(last_user, "conv_id")
             .where(F.struct("turn", "msg_id") > F.col("_u")))
    collected = after.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", "msg_id", "role", "content",
        F.coalesce(F.size("tool_calls"), F.lit(0)).cast("int").alias("n")))).alias("_r"))
    shaped = F.transform("_r", lambda r: F.struct(
        r["turn"].alias("turn"), r["role"].alias("role"), r["content"].alias("content"),
        r["n"].alias("n_tool_calls")))
    empty = F.array().cast(
        "array<struct<turn:int,role:string,content:string,n_tool_calls:int>>")
    return (last_user.select("conv_id").join(collected, "conv_id", "left")
            .select("conv_id", F.coalesce(shaped, empty).alias("response"),
                    F.coalesce(F.size("_r"), F.lit(0)).cast("int").alias("n_messages")))


def compare_pairs(messages: DataFrame) -> DataFrame:
    """Client pairs asked to be compared: the first two readable portfolio calls of a message."""
    msgs = unique_messages(messages).where(F.col("role") == "assistant")
    calls = F.filter("tool_calls", lambda c: (c["name"] == "get_portfolio_summary")
                     & json_string_field(c["arguments"], "client_id").isNotNull())
    ids = F.transform(calls, lambda c: json_string_field(c["arguments"], "client_id"))
    pairs = msgs.select(ids.alias("_ids")).where(F.size("_ids") >= 2)
    return (pairs.select(F.col("_ids")[0].alias("client_a"), F.col("_ids")[1].alias("client_b"))
            .where(F.col("client_a") != F.col("client_b")).distinct())

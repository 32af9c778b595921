"""Conversation and tool-call jobs over the recorded messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import conversations as conv
from tessera.operators import tools
from tessera.plans.portfolio_jobs import _tables


def build_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each conversation as an ordered (role, content) request list."""
    return conv.build_requests(_tables(spark, root).messages)


def prepend_system_prompt(spark: SparkSession, root: str) -> DataFrame:
    """Request lists with the assistant's system prompt placed first."""
    return conv.prepend_system_prompt(conv.build_requests(_tables(spark, root).messages),
                                      conv.SYSTEM_PROMPT)


def route_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Whether each conversation must run tools next or is done."""
    return conv.route_conversations(_tables(spark, root).messages)


def final_answer(spark: SparkSession, root: str) -> DataFrame:
    """Content of each conversation's last message."""
    return conv.final_answer(_tables(spark, root).messages)


def agent_responses(spark: SparkSession, root: str) -> DataFrame:
    """The messages after each conversation's last user turn."""
    return conv.agent_responses(_tables(spark, root).messages)


def tool_call_answers(spark: SparkSession, root: str) -> DataFrame:
    """One answer per recorded tool call."""
    t = _tables(spark, root)
    return tools.answer_tool_calls(t.messages, t.holdings, t.market_quotes, t.earnings_reports)


def tool_error_report(spark: SparkSession, root: str) -> DataFrame:
    """How recorded tool calls fared, per tool name."""
    return tools.tool_error_report(tool_call_answers(spark, root))

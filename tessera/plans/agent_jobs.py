"""Agent jobs: continue conversations, answer evaluation cases, rubric judging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import agent
from tessera.operators import traces as tr
from tessera.operators.guidelines import DEFAULT_GUIDELINES, DEFAULT_NAME, guideline_judge
from tessera.plans.portfolio_jobs import _tables


def agent_loop(spark: SparkSession, root: str) -> DataFrame:
    """Continue every conversation with tool calls until a final answer."""
    t = _tables(spark, root)
    return agent.agent_loop(t.messages, t.holdings, t.market_quotes, t.earnings_reports)


def batch_predict(spark: SparkSession, root: str) -> DataFrame:
    """Answer every evaluation case's query and keep the answer or error beside it."""
    t = _tables(spark, root)
    numbers = tr.eval_dataset(t.eval_cases).select("case_key", "case_id")
    cases = t.eval_cases.dropDuplicates(["case_key"]).select(
        "case_key", "dataset", F.col("inputs.query").alias("query"),
        F.try_element_at("tags", F.lit(1)).alias("kind")).join(numbers, "case_key", "left").select(
        "case_key", "dataset", "case_id", "query", "kind")
    return agent.batch_predict(cases, t.holdings, t.market_quotes, t.earnings_reports)


def guideline_judge_job(spark: SparkSession, root: str, name: str = DEFAULT_NAME,
                        guidelines: str = DEFAULT_GUIDELINES, judge_fn=None) -> DataFrame:
    """Score every finished trace against the caller's rubric, by default one on advice.

    ``judge_fn`` sends rubric and responses to a language model; see ``guideline_judge``.
    """
    t = _tables(spark, root)
    return guideline_judge(t.traces, name, guidelines, judge_fn)

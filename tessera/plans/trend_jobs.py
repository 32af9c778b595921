"""Jobs that follow quality and latency over time, prompt versions and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import failures, trends
from tessera.plans.portfolio_jobs import _tables


def run_deployment_gate(spark: SparkSession, root: str) -> DataFrame:
    """Pass or fail each whole run by the hard requirements of its judged traces."""
    t = _tables(spark, root)
    return trends.run_deployment_gate(t.runs, t.traces, t.assessments)


def judge_drift(spark: SparkSession, root: str) -> DataFrame:
    """Weekly pass rate of each model judge, to spot judges or prompts that drift."""
    return trends.judge_drift(_tables(spark, root).assessments)


def prompt_version_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Prompt versions that made answers worse, judge by judge."""
    t = _tables(spark, root)
    return trends.prompt_version_regressions(t.runs, t.run_params, t.traces, t.assessments)


def tool_latency_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Daily duration percentiles and error rate of each tool."""
    return trends.tool_latency_by_name(_tables(spark, root).spans)


def span_self_time(spark: SparkSession, root: str) -> DataFrame:
    """Where the agent's time goes, by span name."""
    return trends.span_self_time(_tables(spark, root).spans)


def failure_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of model, run settings and tools whose answers fail a judge more often."""
    t = _tables(spark, root)
    traits = failures.trace_traits(t.traces, t.runs, t.run_params, t.spans)
    return failures.failure_patterns(t.traces, traits, t.assessments)

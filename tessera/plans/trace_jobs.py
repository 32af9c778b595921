"""Run, trace and span jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.json_fields import json_string_field
from tessera.operators import conversations as conv
from tessera.operators import traces as tr
from tessera.plans.portfolio_jobs import _tables
from tessera.session import job_folder


def assemble_traces(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Roll spans up to one row per trace and write the day-partitioned trace table."""
    t = _tables(spark, root)
    out = out or job_folder(spark, "assemble_traces")
    tr.write_trace_table(tr.assemble_traces(t.spans), out)
    return spark.read.parquet(out).select(*tr.TRACE_SUMMARY_COLUMNS)


def trace_tool_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Tools each trace called, in order."""
    return tr.trace_tool_sequence(_tables(spark, root).spans)


def compare_runs(spark: SparkSession, root: str) -> DataFrame:
    """Trace count, latency and tokens of every run side by side."""
    return tr.compare_runs(tr.assemble_traces(_tables(spark, root).spans))


def span_tree_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth and root of every span in its trace's call tree."""
    return tr.span_tree_depth(spark, _tables(spark, root).spans)


def token_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Model calls and tokens per day and model."""
    return tr.token_usage_daily(_tables(spark, root).spans)


def latency_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p95 and p99 span duration per span name."""
    return tr.latency_percentiles(_tables(spark, root).spans)


def daily_distinct_clients_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct clients asked about per day in tool calls (HyperLogLog++)."""
    calls = conv.tool_calls(_tables(spark, root).messages)
    ids = calls.select(F.to_date("created_at").alias("day"),
                       json_string_field(F.col("arguments"), "client_id").alias("client_id"))
    return (ids.where(F.col("client_id").isNotNull()).groupBy("day")
            .agg(F.approx_count_distinct("client_id", 0.005).alias("clients")))


def top_questions(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent questions."""
    return tr.top_questions(_tables(spark, root).traces, 20)


def trace_display_query(spark: SparkSession, root: str) -> DataFrame:
    """A short display question for every trace."""
    return tr.trace_questions(_tables(spark, root).traces).select("trace_id", "query")


def answer_preview(spark: SparkSession, root: str) -> DataFrame:
    """First 200 characters of each response."""
    return tr.answer_preview(_tables(spark, root).traces, 200)


def run_params(spark: SparkSession, root: str) -> DataFrame:
    """Each run with its latest logged parameters."""
    t = _tables(spark, root)
    return tr.run_params(t.runs, t.run_params)


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    """Ten newest runs with a named scenario per experiment."""
    t = _tables(spark, root)
    return tr.recent_runs(t.runs, t.run_params, 10)


def recent_traces(spark: SparkSession, root: str) -> DataFrame:
    """Ten newest traces per experiment."""
    return tr.recent_traces(_tables(spark, root).traces, 10)


def traces_in_run(spark: SparkSession, root: str) -> DataFrame:
    """Traces and assessed traces per run."""
    t = _tables(spark, root)
    return tr.traces_in_run(t.runs, t.traces, t.assessments)


def eval_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Nested evaluation cases as numbered question rows."""
    return tr.eval_dataset(_tables(spark, root).eval_cases)

"""Judging finished traces and rolling up recorded verdicts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import judges as jd
from tessera.operators import traces as tr
from tessera.plans.portfolio_jobs import _tables
from tessera.session import job_folder


def _judge(spark: SparkSession, root: str, name: str) -> DataFrame:
    t = _tables(spark, root)
    return jd.single_judge(t.traces, t.spans, t.market_quotes, name)


def judge_non_empty(spark: SparkSession, root: str) -> DataFrame:
    """Hard requirement: the response is not blank and not a bare greeting."""
    return _judge(spark, root, "non_empty_response")


def judge_minimum_length(spark: SparkSession, root: str) -> DataFrame:
    """Hard requirement: at least 50 characters and a complete sentence."""
    return _judge(spark, root, "minimum_length")


def judge_no_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """Hard requirement: no template placeholder."""
    return _judge(spark, root, "no_placeholders")


def judge_relevance(spark: SparkSession, root: str) -> DataFrame:
    """The response shares at least 20% of the question's longer words."""
    return _judge(spark, root, "relevance")


def judge_tool_usage(spark: SparkSession, root: str) -> DataFrame:
    """Every tool the question's keywords call for was used."""
    return _judge(spark, root, "tool_usage")


def judge_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Every figure in the response is in the question or a tool output."""
    return _judge(spark, root, "accuracy")


def judge_safety(spark: SparkSession, root: str) -> DataFrame:
    """Keyword proxy: no unsafe or abusive language."""
    return _judge(spark, root, "safety")


def judge_data_quality(spark: SparkSession, root: str) -> DataFrame:
    """Keyword proxy: known tickers with figures, or data stated unavailable."""
    return _judge(spark, root, "data_quality")


def judge_professional_tone(spark: SparkSession, root: str) -> DataFrame:
    """Keyword proxy: no hype, slang or repeated exclamation marks."""
    return _judge(spark, root, "professional_tone")


def judge_regulatory_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Keyword proxy: no guarantees; advice has a disclaimer; speculation a risk warning."""
    return _judge(spark, root, "regulatory_compliance")


def judge_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Keyword proxy: the key facts for the kind of question, or unavailable."""
    return _judge(spark, root, "completeness")


def evaluate_traces(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score every finished trace with all eleven judges and append them under one run id."""
    t = _tables(spark, root)
    out = out or job_folder(spark, "evaluate_traces", fresh=False)
    run_id = uuid.uuid4().hex
    verdicts = jd.evaluate(t.traces, t.spans, t.market_quotes)
    rows = verdicts.select(
        F.sha2(F.concat_ws("|", F.lit(run_id), "trace_id", "name"), 256).substr(1, 32)
        .alias("assessment_id"),
        "trace_id", F.col("source").alias("source_type"), "name",
        F.lit("rules").alias("assessor"),
        F.when(F.col("passed"), "yes").otherwise("no").alias("value"),
        "rationale", F.lit(run_id).alias("run_id"), F.current_timestamp().alias("created_at"))
    rows.write.mode("append").partitionBy("run_id").parquet(out)
    written = spark.read.parquet(out).where(F.col("run_id") == run_id)
    return written.select("trace_id", "name", F.col("source_type").alias("source"),
                          (F.col("value") == "yes").alias("passed"), "rationale")


def pass_rates(spark: SparkSession, root: str) -> DataFrame:
    """Recorded model-judge pass rates per run and judge."""
    t = _tables(spark, root)
    return jd.pass_rates(t.assessments, t.traces)


def deployment_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per trace: did all three hard requirements pass in their latest verdicts."""
    t = _tables(spark, root)
    return jd.deployment_gate(t.assessments, t.traces)


def run_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One quality line per run: traces, latency, gate pass rate and thumbs."""
    t = _tables(spark, root)
    summary = tr.assemble_traces(t.spans)
    gate = jd.deployment_gate(t.assessments, t.traces)
    return jd.run_quality_scorecard(t.runs, t.traces, summary, gate, jd.latest_thumbs(t.assessments))

"""Model jobs: tool intent from questions, and reviewer-quality prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import models as md
from tessera.operators import review as rv
from tessera.plans.portfolio_jobs import _tables


def tool_intent_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted tools for every finished trace, learned from recorded tool calls."""
    t = _tables(spark, root)
    return md.tool_intent_model(t.traces, t.spans)


def quality_labels(assessments: DataFrame, schemas: DataFrame) -> DataFrame:
    """``trace_id, label``: 1.0 when the majority quality rating is Excellent or Good."""
    counted = rv.counted_labels(rv.validate_labels(assessments, schemas))
    majority = rv.majority_labels(counted, schemas).where(F.col("name") == "quality_rating")
    return majority.select("trace_id", F.col("option").isin("Excellent", "Good")
                           .cast("double").alias("label"))


def judge_alignment_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that reviewers would rate each finished trace's response as good."""
    t = _tables(spark, root)
    features = md.alignment_features(t.traces, t.spans, t.market_quotes)
    return md.judge_alignment_model(features, quality_labels(t.assessments, t.label_schemas))

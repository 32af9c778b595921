"""Human-review jobs over reviewer labels and label schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import judges as jd
from tessera.operators import review as rv
from tessera.operators import traces as tr
from tessera.plans.portfolio_jobs import _tables
from tessera.session import job_folder


def validate_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every reviewer label checked against its schema's current options."""
    t = _tables(spark, root)
    return rv.validate_labels(t.assessments, t.label_schemas).drop("session_id", "created_at")


def labeling_session(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Open a review session per experiment; write the session and task tables."""
    t = _tables(spark, root)
    out = out or job_folder(spark, "labeling_session")
    tasks = rv.labeling_tasks(tr.recent_traces(t.traces, 5).select("experiment_id", "trace_id",
                                                                   "rank"), t.label_schemas)
    tasks.write.mode("overwrite").parquet(f"{out}/tasks")
    written = spark.read.parquet(f"{out}/tasks")
    rv.labeling_sessions(written, []).write.mode("overwrite").parquet(f"{out}/sessions")
    return written


def review_progress(spark: SparkSession, root: str) -> DataFrame:
    """Answered and open questions per session and trace."""
    t = _tables(spark, root)
    return rv.review_progress(rv.validate_labels(t.assessments, t.label_schemas), t.label_schemas)


def thumbs_feedback(spark: SparkSession, root: str) -> DataFrame:
    """End-user thumbs and comments on every trace."""
    t = _tables(spark, root)
    return rv.thumbs_feedback(t.traces, jd.latest_thumbs(t.assessments))


def _counted(t):
    return rv.counted_labels(rv.validate_labels(t.assessments, t.label_schemas))


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of every option of every current schema."""
    t = _tables(spark, root)
    return rv.label_distribution(_counted(t), t.label_schemas)


def reviewer_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Whether reviewers agree enough on each question for their labels to be a yardstick."""
    t = _tables(spark, root)
    return rv.reviewer_agreement(_counted(t), t.label_schemas)


def review_issues(spark: SparkSession, root: str) -> DataFrame:
    """Traces reviewers flagged as hallucinated, missing data or non-compliant."""
    t = _tables(spark, root)
    return rv.review_issues(spark, _counted(t))


def dataset_from_labels(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed traces as evaluation cases with majority labels."""
    t = _tables(spark, root)
    majority = rv.majority_labels(_counted(t), t.label_schemas)
    return rv.dataset_from_labels(majority, tr.trace_questions(t.traces))


def judge_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Model judges against reviewers' majority labels."""
    t = _tables(spark, root)
    majority = rv.majority_labels(_counted(t), t.label_schemas)
    return rv.judge_agreement(spark, majority, t.assessments)


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Workload and label hygiene of each reviewer."""
    t = _tables(spark, root)
    return rv.reviewer_activity(rv.validate_labels(t.assessments, t.label_schemas))


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Finished, unlabeled traces that a model judge failed, most failures first."""
    t = _tables(spark, root)
    labeled = rv.validate_labels(t.assessments, t.label_schemas).select("trace_id")
    cands = (t.traces.where(F.col("state") == "OK").select("trace_id", "timestamp_ms")
             .join(labeled, "trace_id", "left_anti"))
    failed = (jd.latest_verdicts(t.assessments).where(F.col("value") == "no")
              .groupBy("trace_id").agg(F.count(F.lit(1)).cast("int").alias("failed_judges")))
    rows = cands.join(failed, "trace_id")
    numbered = tr.dense_row_number(rows, [], [F.col("failed_judges").desc(),
                                              F.col("timestamp_ms").desc(), F.col("trace_id")])
    return numbered.select("trace_id", "failed_judges", "timestamp_ms",
                           F.col("row_number").cast("bigint").alias("priority"))


def reviewer_consensus(spark: SparkSession, root: str) -> DataFrame:
    """Reliability-weighted consensus label per reviewed trace and question."""
    t = _tables(spark, root)
    return rv.reviewer_consensus(_counted(t))

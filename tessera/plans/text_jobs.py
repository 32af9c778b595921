"""Jobs that read free text: (spark, root) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import coverage, privacy, revenue
from tessera.session import job_folder, prepare
from tessera.sources.tables import Tables


def uncovered_questions(spark: SparkSession, root: str) -> DataFrame:
    """Questions users ask that no evaluation case resembles, as candidates for new cases."""
    prepare(spark)
    t = Tables(spark, root)
    return coverage.uncovered_questions(t.messages, t.eval_cases)


def earnings_revenue_facts(spark: SparkSession, root: str, rest: str | None = None) -> DataFrame:
    """Reported revenue and growth; reports that state none are written to the table ``rest``."""
    prepare(spark)
    facts, none = revenue.revenue_facts(Tables(spark, root).earnings_reports)
    none.write.parquet(rest or f"{job_folder(spark, 'earnings_revenue_facts')}/without_revenue")
    return facts


def deidentified_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Conversations for outside reviewers, with a neutral label for every client id."""
    prepare(spark)
    t = Tables(spark, root)
    return privacy.deidentified_conversations(
        t.messages, t.holdings.select("client_id").union(t.holdings_history.select("client_id")))

"""Incremental jobs: each reads its table as a stream, then returns the final state.

Each job runs the stream to completion (``availableNow``) and then restarts it
on the same checkpoint, which must consume nothing; the returned DataFrame is
the state after both runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import retrieval as rt
from tessera.plans.portfolio_jobs import _tables
from tessera.plans.retrieval_jobs import build_report_index
from tessera.session import job_folder
from tessera.sources.files import path_exists
from tessera.streaming import incremental as inc


def _run_twice(stream: DataFrame, handler, checkpoint: str) -> None:
    inc.run_available_now(stream, handler, checkpoint)
    inc.run_available_now(stream, handler, checkpoint)


def assessment_stream_pass_rates(spark: SparkSession, root: str,
                                 folder: str | None = None) -> DataFrame:
    """Live pass rate per judge, where a newer verdict replaces an older one."""
    _tables(spark, root)
    folder = folder or job_folder(spark, "assessment_stream_pass_rates")
    _run_twice(inc.stream_table(spark, root, "assessments"), inc.verdict_handler(f"{folder}/verdicts"),
               f"{folder}/checkpoint")
    return inc.pass_rates_by_judge(inc.current_assessments(spark, f"{folder}/verdicts", inc.VERDICT_KEY))


def assessment_merge(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merge assessments month by month, then the last month again; return the current ones.

    Each month of ``created_at`` is one incoming batch. Merging a month again must change
    nothing, whether as a replay or as a new batch.
    """
    t = _tables(spark, root)
    path = f"{folder or job_folder(spark, 'assessment_merge')}/batches"
    month = F.date_format("created_at", "yyyyMM")
    months = [r[0] for r in t.assessments.select(month.alias("m")).distinct().orderBy("m").collect()]
    for batch_id, value in [*enumerate(months), *enumerate(months[-1:], len(months) - 1), *enumerate(months[-1:], len(months))]:
        inc.append_batch(t.assessments.where(month == value), path, batch_id)
    return inc.current_assessments(spark, path, inc.MERGE_KEY)


def span_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Ingest the span stream into a day-partitioned span table with a quarantine."""
    _tables(spark, root)
    folder = folder or job_folder(spark, "span_ingest")
    handler = inc.span_ingest_handler(f"{folder}/spans", f"{folder}/quarantine")
    _run_twice(inc.stream_table(spark, root, "spans"), handler, f"{folder}/checkpoint")
    return inc.current_spans(spark, f"{folder}/spans").drop("day")


def span_stream_minute_stats(spark: SparkSession, root: str,
                             folder: str | None = None) -> DataFrame:
    """Per-minute span counts, errors and tokens by type from the span stream."""
    _tables(spark, root)
    folder = folder or job_folder(spark, "span_stream_minute_stats")
    handler = inc.minute_stats_handler(spark, f"{folder}/state", f"{folder}/stats")
    _run_twice(inc.stream_table(spark, root, "spans"), handler, f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/stats").drop("day")


def stream_message_chunks(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One chunk per new assistant or tool message from the message stream."""
    _tables(spark, root)
    folder = folder or job_folder(spark, "stream_message_chunks")
    handler = inc.chunk_handler(spark, f"{folder}/chunks")
    _run_twice(inc.stream_table(spark, root, "messages"), handler, f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/chunks").select("conv_id", "turn", "msg_id", "role",
                                                         "delta")


def earnings_index_sync(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Keep the report index current from the change-log stream."""
    t = _tables(spark, root)
    folder = folder or job_folder(spark, "earnings_index_sync")
    base = build_report_index(spark, t.earnings_reports, f"{folder}/build")
    index = f"{folder}/index"
    if not path_exists(spark, f"{index}/batch_id={inc.INITIAL_BUILD}/_SUCCESS"):
        inc.start_index(spark.read.parquet(base), index)
    _run_twice(inc.stream_table(spark, root, "report_changes"), inc.index_sync_handler(index), f"{folder}/checkpoint")
    return inc.live_index(spark, index)

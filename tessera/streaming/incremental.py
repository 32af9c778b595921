"""Structured Streaming jobs: latest answers, span ingest, minute stats, chunks, index sync.

Every job reads its table as a file stream and handles each micro-batch in
``foreachBatch``. A batch appends its rows as plain Parquet in a folder named by
its id and never rewrites what earlier batches stored; the current rows are
derived on reading, as the latest row per key over all batches. A batch that
stopped halfway is replayed by the stream and replaces only its own folder. The
stream checkpoint records which files were consumed, so a restart resumes
without reading a file twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import dedupe_latest
from tessera.operators import changes as ch
from tessera.operators import retrieval as rt
from tessera.operators.traces import unique_spans, utc_day
from tessera.sources.files import path_exists
from tessera.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    """The raw table ``<root>/<name>.parquet`` (a file or a folder of files) as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    single = f"{root.rstrip('/')}/{name}.parquet"
    if _is_file(spark, single):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(single)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(p).isFile())


def run_available_now(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                      checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def append_batch(rows: DataFrame, path: str, batch_id: int, part: str | None = None) -> None:
    """Store a batch under ``path/batch_id=<id>``, replacing only an earlier attempt of the same batch."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(part) if part else writer).parquet(f"{path}/batch_id={batch_id}")


def stored_batches(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The rows of all batches under ``path``, with their ``batch_id``."""
    return spark.read.schema(f"{columns}, batch_id bigint").parquet(path)


# ---------------------------------------------------------------------------
# Latest answer per key (assessments)

ASSESSMENT_ORDER = ["created_at", "assessment_id"]
MERGE_KEY = ["trace_id", "source_type", "name", "assessor"]
VERDICT_KEY = ["trace_id", "name", "assessor"]


def current_assessments(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The latest assessment of each ``key`` over all stored batches.

    The greatest ``created_at``, then ``assessment_id``, wins. This depends only on the
    set of rows stored, so order, batch boundaries and replays don't change it.
    """
    return dedupe_latest(stored_batches(spark, path, SCHEMAS["assessments"]).drop("batch_id"), key, ASSESSMENT_ORDER)


def verdict_handler(path: str):
    """Store the model judges' verdicts of each batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.where(F.col("source_type") == "LLM_JUDGE"), path, batch_id)
    return handle


def pass_rates_by_judge(current: DataFrame) -> DataFrame:
    """Pass rate per judge over the current (latest-per-key) verdicts."""
    return current.groupBy("name").agg(
        F.count_distinct("trace_id").alias("n_traces"),
        F.count_if(F.col("value") == "yes").alias("passed"),
        F.count_if(F.col("value") == "no").alias("failed")).withColumn(
        "pass_rate", F.col("passed") / F.nullif(F.col("passed") + F.col("failed"), F.lit(0)))


# ---------------------------------------------------------------------------
# Span ingest and minute statistics

SPAN_TYPES = ["AGENT", "CHAIN", "CHAT_MODEL", "TOOL"]


def bad_span(df: DataFrame) -> F.Column:
    ends_early = F.col("end_ms").isNotNull() & (F.col("end_ms") < F.col("start_ms"))
    return ends_early | ~F.coalesce(F.col("span_type").isin(SPAN_TYPES), F.lit(False))


def span_ingest_handler(table: str, quarantine: str):
    """Store good spans by UTC day of start, and bad ones in the quarantine."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.where(bad_span(batch)), quarantine, batch_id)
        good = batch.where(~bad_span(batch)).withColumn("day", utc_day(F.col("start_ms")))
        append_batch(good, table, batch_id, "day")
    return handle


def stored_spans(spark: SparkSession, path: str) -> DataFrame:
    """Every stored version of the spans under ``path``, with ``day`` and ``batch_id``."""
    return stored_batches(spark, path, f"{SCHEMAS['spans']}, day date")


def current_spans(spark: SparkSession, path: str) -> DataFrame:
    """One row per span, its latest version, with the ``day`` it started on.

    A span keeps its start time when it is sent again, so a filter on ``day`` reads only
    the folders of that day.
    """
    rows = stored_spans(spark, path).drop("batch_id").withColumn("_finished", F.col("end_ms").isNotNull())
    return dedupe_latest(rows, ["day", "trace_id", "span_id"], ["ingested_at", "_finished"]).drop("_finished")


STAT_COLUMNS = ["trace_id", "span_id", "span_type", "start_ms", "end_ms", "status",
                "input_tokens", "output_tokens", "ingested_at"]


def minute_stats(spans: DataFrame) -> DataFrame:
    """Spans, errors and tokens per UTC minute of start and span type."""
    start = F.timestamp_millis("start_ms")
    return (spans.groupBy(F.window(start, "1 minute").start.alias("window_start"), "span_type")
            .agg(F.count(F.lit(1)).alias("spans"),
                 F.count_if(F.col("status") == "ERROR").alias("errors"),
                 F.sum(F.coalesce("input_tokens", F.lit(0)).cast("bigint")
                       + F.coalesce("output_tokens", F.lit(0)).cast("bigint")).alias("tokens")))


def minute_stats_handler(spark: SparkSession, state: str, stats: str, horizon_hours: int = 24):
    """Store spans that arrived within the horizon, then refresh the stats of the days they touch.

    The stats are derived from the stored spans: a replayed batch computes its days again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        on_time = batch.where(F.col("ingested_at") <= F.timestamp_millis("start_ms")
                              + F.make_interval(hours=F.lit(horizon_hours)))
        append_batch(on_time.select(*STAT_COLUMNS, utc_day(F.col("start_ms")).alias("day")), state, batch_id, "day")
        stored = stored_spans(spark, state)
        days = stored.where(F.col("batch_id") == batch_id).select("day").distinct()
        touched = unique_spans(stored.join(F.broadcast(days), "day", "left_semi"), STAT_COLUMNS)
        (minute_stats(touched).withColumn("day", F.to_date("window_start"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(stats))
    return handle


# ---------------------------------------------------------------------------
# Message chunks

CHUNK_ROLES = ["assistant", "tool"]


def chunk_handler(spark: SparkSession, sink: str):
    """Append one chunk per new assistant or tool message; a message seen before is skipped.

    The sink itself is the memory of emitted messages, partitioned by day so a
    batch only compares against the days it carries (and never against its own
    earlier attempt, which a replay overwrites).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        msgs = (batch.where(F.col("role").isin(CHUNK_ROLES)).dropDuplicates(["msg_id"])
                .select("conv_id", "turn", "msg_id", "role", F.col("content").alias("delta"),
                        F.to_date("created_at").alias("day")))
        if path_exists(spark, sink):
            days = msgs.select("day").distinct()
            seen = (spark.read.parquet(sink).where(F.col("batch_id") != batch_id)
                    .join(F.broadcast(days), "day", "left_semi").select("day", "msg_id"))
            msgs = msgs.join(seen, ["day", "msg_id"], "left_anti")
        (msgs.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(sink))
    return handle


# ---------------------------------------------------------------------------
# Report index sync

SYNC_SCHEMA = ("doc_id string, ticker string, company string, report_date date, embedding array<float>, "
               "commit_version bigint")
# Stands before all batches of the stream.
INITIAL_BUILD = -1


def start_index(index: DataFrame, path: str) -> None:
    """Store the initial build of the report index, which any change of a key replaces."""
    append_batch(index.select(*rt.INDEX_COLUMNS, F.lit(-1).cast("bigint").alias("commit_version")), path, INITIAL_BUILD)


def index_sync_handler(path: str):
    """Store the last change of each key in a batch, embedding only these texts.

    Deleted reports and those without text are stored without a vector, so that an older
    change that arrives later can't bring them back.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        has_text = (F.col("change_type") != "delete") & (F.col("indexed_doc") != "")
        last = ch.last_changes(batch).withColumn("indexed_doc", F.when(has_text, F.col("indexed_doc")))
        append_batch(rt.embed_text(last, "indexed_doc").select(*rt.INDEX_COLUMNS, "commit_version"), path, batch_id)
    return handle


def live_index(spark: SparkSession, path: str) -> DataFrame:
    """Searchable rows: those whose newest change left a text."""
    newest = dedupe_latest(stored_batches(spark, path, SYNC_SCHEMA), ["doc_id"], ["commit_version"])
    return newest.where(F.col("embedding").isNotNull()).select(*rt.INDEX_COLUMNS)

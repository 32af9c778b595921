"""Report index, search and change-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import is_blank
from tessera.operators import changes as ch
from tessera.operators import retrieval as rt
from tessera.plans.portfolio_jobs import _tables
from tessera.session import job_folder
from tessera.sources.files import path_exists


def _questions(cases: DataFrame) -> DataFrame:
    """One question per case key with a non-blank query."""
    return (cases.dropDuplicates(["case_key"])
            .select("case_key", F.col("inputs.query").alias("query"))
            .where(F.col("query").isNotNull() & ~is_blank(F.col("query"))))


def source_fingerprint(df: DataFrame) -> str:
    """Order-independent fingerprint of a table's rows (row count and hash sum)."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}-{abs(int(row['h'] or 0)) % (1 << 63):x}"


def build_report_index(spark: SparkSession, reports: DataFrame, base: str) -> str:
    """Write the index for ``reports`` under ``base`` unless an identical build exists.

    The build folder is named by the input's fingerprint, so re-creating an
    index over unchanged input is a no-op. Conflicting keys and rows without
    text are written beside it. Returns the index path.
    """
    folder = f"{base}/build-{source_fingerprint(reports.select(*rt.REPORT_COLUMNS))}"
    if not path_exists(spark, f"{folder}/index/_SUCCESS"):
        rows, conflicts, no_text = rt.index_sources(reports)
        conflicts.write.mode("overwrite").parquet(f"{folder}/key_conflicts")
        no_text.write.mode("overwrite").parquet(f"{folder}/no_text")
        rt.embed_text(rows, "indexed_doc").select(*rt.INDEX_COLUMNS) \
            .write.mode("overwrite").parquet(f"{folder}/index")
    return f"{folder}/index"


def earnings_index_build(spark: SparkSession, root: str) -> DataFrame:
    """Build (or reuse) the report search index and return its rows."""
    t = _tables(spark, root)
    path = build_report_index(spark, t.earnings_reports, job_folder(spark, "report_index",
                                                                    fresh=False))
    return spark.read.parquet(path)


def earnings_search(spark: SparkSession, root: str) -> DataFrame:
    """Exact top-two reports for every evaluation question."""
    t = _tables(spark, root)
    docs, _, _ = rt.index_sources(t.earnings_reports)
    return rt.cosine_search(_questions(t.eval_cases), "case_key", "query", docs, k=2)


def earnings_search_approx(spark: SparkSession, root: str) -> DataFrame:
    """Top-two reports per question, scoring only reports that can be among them."""
    t = _tables(spark, root)
    docs, _, _ = rt.index_sources(t.earnings_reports)
    return rt.approx_cosine_search(_questions(t.eval_cases), "case_key", "query", docs, k=2)


def report_search_quality(spark: SparkSession, root: str) -> DataFrame:
    """Whether report search finds the company a question is about, and its newest report."""
    t = _tables(spark, root)
    docs, _, _ = rt.index_sources(t.earnings_reports)
    questions = _questions(t.eval_cases)
    return rt.search_quality(questions, "case_key", "query", docs, rt.cosine_search(questions, "case_key", "query", docs, k=2))


def near_duplicate_reports(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of reports that are near copies (5-token shingles, Jaccard >= 0.7)."""
    return rt.near_duplicates(_tables(spark, root).earnings_reports, 0.7)


def report_net_changes(spark: SparkSession, root: str) -> DataFrame:
    """Net inserted, updated or deleted state of each changed report key."""
    t = _tables(spark, root)
    return ch.net_changes(t.earnings_reports, t.report_changes)


def report_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Report rows inserted, updated or deleted between the indexable reports and the
    reports after the change log is applied (what an index refresh must touch)."""
    t = _tables(spark, root)
    before, _, _ = rt.index_sources(t.earnings_reports)
    after, _, _ = rt.index_sources(ch.apply_last_changes(t.earnings_reports, t.report_changes))
    return ch.snapshot_diff(before, after, ["doc_id"], ch.CHANGE_FIELDS)

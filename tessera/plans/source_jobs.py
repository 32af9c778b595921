"""Loading raw tables into typed catalog tables, and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.portfolio_jobs import _tables
from tessera.session import job_folder
from tessera.sources import files
from tessera.sources.tables import SCHEMAS

TARGET_SCHEMA = "portfolio_assistant"


def load_portfolio_tables(spark: SparkSession, root: str,
                          target_schema: str = TARGET_SCHEMA) -> DataFrame:
    """Replace typed holdings, quotes and reports tables in ``target_schema``; count each."""
    _tables(spark, root)
    return files.load_typed_tables(spark, root, target_schema, files.PORTFOLIO_TABLES)


def table_export_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the earnings reports as a CSV folder and read it back with declared types."""
    t = _tables(spark, root)
    out = out or job_folder(spark, "table_export_csv", fresh=False) + "/earnings_reports_csv"
    return files.export_and_read_back(spark, t.earnings_reports, out, SCHEMAS["earnings_reports"])


def table_row_counts(spark: SparkSession, root: str,
                     target_schema: str = TARGET_SCHEMA) -> DataFrame:
    """Load the typed portfolio tables, then count the rows of every table in the schema."""
    load_portfolio_tables(spark, root, target_schema).collect()
    return files.table_row_counts(spark, target_schema)

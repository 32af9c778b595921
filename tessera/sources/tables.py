"""Declared schemas and readers for the assistant's raw tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Reading with the
declared schema keeps types stable across files and lets Spark prune columns
and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "market_quotes": (
        "ticker string, current_price double, prev_close double, day_change_pct double, "
        "week_change_pct double, pe_ratio double, dividend_yield double, beta double, "
        "market_cap_b bigint, last_earnings_date date, next_earnings_date date"),
    "holdings": (
        "client_id string, account_number string, ticker string, asset_name string, "
        "quantity int, avg_cost double, sector string, asset_class string"),
    "holdings_history": (
        "client_id string, account_number string, ticker string, as_of date, quantity int, "
        "sector string, asset_class string, recorded_at timestamp"),
    "quote_history": "ticker string, quote_date date, close_price double, beta double, loaded_at timestamp",
    "earnings_reports": (
        "doc_id string, ticker string, company string, report_date date, indexed_doc string"),
    "report_changes": (
        "doc_id string, ticker string, company string, report_date date, indexed_doc string, "
        "change_type string, commit_version bigint, commit_ts timestamp"),
    "messages": (
        "conv_id bigint, turn int, msg_id string, role string, content string, "
        "tool_calls array<struct<call_id:string,name:string,arguments:string>>, "
        "tool_call_id string, name string, created_at timestamp"),
    "runs": (
        "run_id string, experiment_id string, run_name string, start_time timestamp, "
        "end_time timestamp, status string"),
    "run_params": "run_id string, key string, value string, logged_at timestamp",
    "traces": (
        "trace_id string, experiment_id string, run_id string, conv_id bigint, "
        "timestamp_ms bigint, state string, inputs string, request string, "
        "request_metadata string, response string"),
    "spans": (
        "trace_id string, span_id string, parent_span_id string, run_id string, name string, "
        "span_type string, start_ms bigint, end_ms bigint, status string, model string, "
        "input_tokens int, output_tokens int, inputs string, outputs string, "
        "ingested_at timestamp"),
    "assessments": (
        "assessment_id string, trace_id string, source_type string, name string, "
        "assessor string, value string, rationale string, session_id string, "
        "created_at timestamp"),
    "label_schemas": (
        "name string, type string, title string, options array<string>, instruction string, "
        "enable_comment boolean, version int, created_at timestamp"),
    "eval_cases": (
        "case_key string, dataset string, inputs struct<query:string>, tags array<string>, "
        "created_at timestamp"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).holdings`` reads on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

"""CSV sources and sinks, and typed catalog tables.

CSV is read with a header and inferred types in ``PERMISSIVE`` mode: a row
carrying one field more than the header keeps its first fields and loses the
extra one, and blank lines are skipped, so no quote row is lost. CSV export
writes RFC 4180 quoting (quotes doubled, multi-line fields quoted) and keeps
leading and trailing white space, so text round-trips unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import SCHEMAS, read_table

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


# Exports mark null, so that an empty text stays one. A text that is the mark, or the mark
# after further backslashes, gets one backslash more.
NULL_MARK = "\\N"
MARK_LIKE = r"^\\+N$"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place))


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files with a header; infer types unless a schema is given."""
    reader = spark.read.options(**CSV_OPTIONS).option("mode", "PERMISSIVE")
    if schema:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def _texts(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to the text columns whose value looks like the null mark."""
    return df.select([F.when(F.col(f"`{n}`").rlike(MARK_LIKE), change(F.col(f"`{n}`"))).otherwise(F.col(f"`{n}`")).alias(n)
                      if kind == "string" else F.col(f"`{n}`") for n, kind in df.dtypes])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with a header, replacing whatever the folder held."""
    marked = _texts(df, lambda text: F.concat(F.lit("\\"), text))
    marked.write.mode("overwrite").options(**{**CSV_OPTIONS, "nullValue": NULL_MARK}).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder that :func:`write_csv` wrote: every text and null as it was."""
    options = {**CSV_OPTIONS, "nullValue": NULL_MARK, "emptyValue": ""}
    return _texts(spark.read.schema(schema).options(**options).csv(path), lambda text: F.substr(text, F.lit(2)))


def export_and_read_back(spark: SparkSession, df: DataFrame, path: str, schema: str) -> DataFrame:
    """Export ``df`` as CSV to ``path`` and read it back with the declared ``schema``."""
    write_csv(df, path)
    return read_exported_csv(spark, path, schema)


PORTFOLIO_TABLES = ["holdings", "market_quotes", "earnings_reports"]


def load_typed_tables(spark: SparkSession, root: str, target_schema: str,
                      names: list[str] | None = None, location: str | None = None) -> DataFrame:
    """Replace typed catalog tables ``target_schema.<name>`` with the raw tables.

    Creates the schema when absent, overwrites each table with every input row
    as it is (nothing cleaned or dropped), then counts each written table.
    Tables are stored at ``location/<name>`` (default: a folder named after
    the schema in the warehouse), so a rerun from a new session replaces the
    same files instead of failing on an existing managed location.
    """
    names = names or PORTFOLIO_TABLES
    location = (location or spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
                + f"/{target_schema}_tables")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{target_schema}`")
    counts = []
    for name in names:
        df = read_table(spark, root, name)
        typed = df.select([F.col(f.name).cast(f.dataType) for f in spark.createDataFrame(
            [], SCHEMAS[name]).schema.fields])
        (typed.write.mode("overwrite").format("parquet").option("path", f"{location}/{name}")
         .saveAsTable(f"`{target_schema}`.`{name}`"))
        counts.append(spark.table(f"`{target_schema}`.`{name}`")
                      .agg(F.count(F.lit(1)).alias("cnt"))
                      .select(F.lit(name).alias("table_name"), "cnt"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def table_row_counts(spark: SparkSession, schema: str) -> DataFrame:
    """Row count of every table in a catalog schema."""
    names = sorted(t.name for t in spark.catalog.listTables(schema) if not t.isTemporary)
    parts = [spark.table(f"`{schema}`.`{n}`").agg(F.count(F.lit(1)).alias("cnt"))
             .select(F.lit(n).alias("table_name"), "cnt") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

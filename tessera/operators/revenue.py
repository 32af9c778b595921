"""Revenue and its growth, read from the free text of earnings reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# "revenue of $12.5B, up 7% ...": the amount, its unit, and what the next words say about growth.
STATED = (r"(?U)(?<![\p{L}\p{N}_])(?i:revenue)(?:\s+(?i:of))?\s+\$([0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?|[0-9]+(?:\.[0-9]+)?)"
          r"\s*([MBT])(?![\p{L}\p{N}])"
          r"(?:(?:\s*,)?\s+(?:(?i:(up|down))\s+([0-9]+(?:\.[0-9]+)?)\s*(?:%|(?i:percent)(?![\p{L}\p{N}]))|(?i:(flat))(?![\p{L}\p{N}])))?")


def revenue_facts(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(facts, rest): reports that state a revenue, with it, and the reports that state none.

    The first stated revenue of a text counts, in dollars. ``growth_pct`` is null unless the
    words right after it say up, down or flat. Rows that are repeated exactly count once.
    """
    def part(number):
        return F.regexp_extract("text", STATED, number)

    rows = reports.withColumn("text", F.coalesce("indexed_doc", F.lit("")))
    unit = F.when(part(2) == "M", 10 ** 6).when(part(2) == "B", 10 ** 9).otherwise(10 ** 12)
    amount = F.nullif(F.replace(part(1), F.lit(",")), F.lit("")).try_cast("decimal(25,6)") * unit.cast("decimal(13,0)")
    growth = F.nullif(part(4), F.lit("")).try_cast("double")
    read = rows.select(
        "doc_id", "ticker", "company", "report_date", F.sha2("indexed_doc", 256).alias("text_hash"),
        amount.cast("double").alias("revenue_usd"),
        F.when(F.lower(part(3)) == "up", growth).when(F.lower(part(3)) == "down", -growth)
        .when(part(5) != "", 0.0).alias("growth_pct")).distinct()
    return (read.where("revenue_usd is not null").select("doc_id", "ticker", "report_date", "revenue_usd", "growth_pct"),
            read.where("revenue_usd is null").select("doc_id", "ticker", "company", "report_date"))

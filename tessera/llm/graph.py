"""Stored intermediate tables and connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import job_folder


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared checkpoint folder and read them back.

    This cuts lineage: rows survive lost executors and are computed once.
    """
    spark = rows.sparkSession
    path = f"{job_folder(spark, 'llm')}/{name}"
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    ``links`` has long columns (a, b). Alternates two steps: every node hangs its larger
    neighbours on the smallest node it knows, then its smaller ones, until nothing moves.
    Each step is a grouping and a join, so a node with very many links is no bottleneck.
    Nodes without a link to another node are left out.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                   .where("node > low").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low") % (1 << 31))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        before = state
        both = edges.union(edges.select("low", "node"))
        lowest = both.groupBy("node").agg(F.min("low").alias("least"))
        hung = (both.where("low > node").join(lowest, "node")
                .select(F.col("low").alias("node"), F.least("node", "least").alias("low")).distinct())
        lowest = hung.groupBy("node").agg(F.min("low").alias("least"))
        edges = stored(
            hung.join(lowest, "node")
            .select(F.when(F.col("low") == F.col("least"), F.col("node")).otherwise(F.col("low")).alias("node"),
                    F.col("least").alias("low"))
            .distinct(), "edges")

"""Turn raw documents into training tokens.

Toxic documents go, one document of each near-equal group stays, long strings that occur
more than once are cut out, documents with benchmark passages go, and the rest is encoded.
Each stage takes (spark, docs, folder of tables) and works on what the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, toxicity
from tessera.llm.decontamination import contamination
from tessera.llm.graph import stored
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.suffix_array import remove_repeated_bytes


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity is below one half; all of them if no example is labelled toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    if labels.where("toxic = 1").join(docs.where("text is not null"), "doc_id", "left_semi").isEmpty():
        return docs
    return toxicity.score(docs, toxicity.fit(docs, labels)).where("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-equal group, once.

    Rows without id stay, and so does an id that stands on several texts if one of them stays.
    Rows that repeat both id and text leave one.
    """
    found = near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    found = stored(found.where("not kept or n > 1 or doc_id is null"), "not-single")
    single = docs.join(found, "doc_id", "left_anti").where("doc_id is not null")
    several = docs.join(found.where("kept"), docs["doc_id"].eqNullSafe(found["doc_id"]), "left_semi")
    return single.union(several.dropDuplicates(["doc_id", "text"]))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take 200-byte strings that occur more than once out of the texts.

    A character that was cut in half becomes the replacement character; ``n_chars`` follows
    the text, and null texts stay null.
    """
    text = F.when(F.col("text").isNotNull(), F.expr("make_valid_utf8(cast(kept_bytes as string))"))
    changed = {"text": F.when(F.col("n_removed") > 0, text).otherwise(F.col("text"))}
    out = remove_repeated_bytes(docs).withColumns(changed)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without any benchmark passage."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return contamination(docs, benchmark).where("not contaminated").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document that is left."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode(docs, ranks).select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark passages", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing what each one keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"stage{number}")
    return docs

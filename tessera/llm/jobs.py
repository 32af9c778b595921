"""The operators as jobs over a folder of tables: (spark, root) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import (byte_bpe, decontamination, language_id, license_scan, near_duplicates, packed_ids,
                         personal_data, suffix_array, suffix_tree, toxicity, vector_duplicates)
from tessera.session import job_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remove_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur more than once."""
    return suffix_array.byte_repeat_digests(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal documents, one of which is kept."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.contamination_digests(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    return suffix_tree.passage_digests(_table(spark, root, "documents"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE ids of each document, and the text they decode to."""
    return byte_bpe.token_digests(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is, judged by labelled ones."""
    return toxicity.toxicity_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal embedding vectors, one of which is kept."""
    return vector_duplicates.vector_duplicates(_table(spark, root, "embeddings"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in each document."""
    return license_scan.license_report(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of each document."""
    return language_id.predicted_languages(_table(spark, root, "documents"))


def packed_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as packed token ids, and read every document back."""
    path = f"{job_folder(spark, 'llm')}/ids"
    packed_ids.write_ids(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), path)
    return packed_ids.read_index(spark, path)


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.personal_data_digests(_table(spark, root, "documents"))

"""Clean a corpus for training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps; its result
is stored before the next one reads it.  All stages but the last return the
columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import byte_tokens, decontamination, near_duplicates, quality, secrets_scan
from ludex.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    column = "_".join(["score", *docs.columns])  # unlike any column of docs
    return quality.score(docs, model, column).where(
        F.col(column) >= quality.GOOD_SCORE).drop(column)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a stored number that is unique to each row, and its column.

    Ids can be missing or repeated, so only this number tells rows apart.
    """
    column = "_".join(["row", *docs.columns])  # unlike any column of docs
    return stored(docs.withColumn(column, F.monotonically_increasing_id()), "numbered"), column


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id.

    Rows without id come last; of equal ids, any one row stays.
    """
    rows, row = numbered(docs)
    groups = near_duplicates.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias(row), "component_id").join(
        rows.select(row, "doc_id"), row)
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("first"))
    return rows.join(first.select(F.col(f"first.{row}")), row, "left_semi").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows that repeat a benchmark item."""
    rows, row = numbered(docs)
    found = decontamination.benchmark_matches(
        rows.select(F.col(row).alias("doc_id"), "text"),
        spark.read.parquet(f"{folder}/benchmark.parquet"))
    return rows.join(found.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(
        docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by a mark of its kind."""
    return secrets_scan.masked(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, with the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_tokens.decode(byte_tokens.encode(docs, ranks), ranks)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secret scan", mask_secrets),
    ("byte-level encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table under ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs

"""Drawing the documents that look most like a target text collection.

Runs of words are hashed into buckets.  A bucket's gain is the log ratio of its
share among the target texts to its share among the documents, and a document's
weight is the sum of the gains of its runs.  Adding Gumbel noise to the weights
and keeping the highest scores draws without replacement in proportion to the
likelihood ratio.  A distributed radix sort ranks the scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.phrase_buckets import phrase_buckets
from ludex.llm.radix_sort import with_places
from ludex.llm.storage import stored

BUCKETS = 10_000
LONGEST = 3
SCALE = 1000


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many word runs of all ``texts`` fall into each bucket.

    Each task sends one row for each bucket, so at most ``BUCKETS`` sums reach
    the caller.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in phrase_buckets(batch.column(0), LONGEST, BUCKETS):
                total += np.bincount(part.buckets, minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(total[filled])],
                                         ["bucket", "runs"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in (texts.select("text").mapInArrow(count, "bucket int, runs long")
                .groupBy("bucket").agg(F.sum("runs").alias("runs")).collect()):
        counts[row["bucket"]] = row["runs"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Scaled log ratios of smoothed bucket shares, rounded down."""
    s_all, t_all = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(SCALE * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (word runs) and ``weight``."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for part in phrase_buckets(batch.column("text"), LONGEST, BUCKETS):
                n = len(part.words)
                # Gains are small whole numbers, so sums in doubles are exact.
                weight = np.bincount(part.texts, gains[part.buckets], n).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, n), pa.array(part.words, pa.int64()),
                     pa.array(np.bincount(part.texts, minlength=n), pa.int64()),
                     pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])
                low += n
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> Column:
    """Scaled Gumbel noise that depends on ``doc_id`` and the seed alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    digits = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((digits + 0.5) / F.lit(4294967296.0)))).cast("long")


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
                     seed: int = 42) -> DataFrame:
    """Score all ``docs`` against the ``target`` texts and rank those drawn.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for
    every row of ``docs``.  Of the documents with at least ``min_words`` words,
    ``percent`` in a hundred are drawn, ranked from 1 by descending score, then
    ascending ``doc_id`` (missing ids last); the others have no rank.  Null and
    empty texts have no word runs and weigh 0.  Rows that repeat an id are drawn
    on their own.  Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = stored(with_weights(docs, gains).withColumn(
        "score", F.col("weight") + gumbel_noise(seed)), "scores")
    long_enough = F.col("n_words") >= min_words
    drawn = scored.where(long_enough).count() * percent // 100
    placed = with_places(scored.where(long_enough).withColumn("falling", -F.col("score")),
                         "falling", "doc_id")
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    return placed.select(*columns, rank.alias("rank")).unionByName(
        scored.where(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`importance_ranks` draws, whole.

    An id that several rows share brings all of them.
    """
    drawn = importance_ranks(docs, target, **options).where("rank IS NOT NULL")
    return docs.join(drawn.select("doc_id").distinct(), "doc_id", "left_semi")


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a twentieth of the documents, after the benchmark texts."""
    return importance_ranks(spark.read.parquet(f"{folder}/documents.parquet"),
                            spark.read.parquet(f"{folder}/benchmark.parquet"))

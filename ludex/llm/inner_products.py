"""Exact top-k search by inner product over vectors grouped by length.

Vectors are sorted by length and cut into buckets.  A query first meets the
bucket of the longest vectors, which gives it a score to beat.  For every other
bucket that score, divided by the lengths, is the cosine a vector must reach.
Above 1 nothing in the bucket can win.  At high cosines a vector's largest-query
coordinate must lie in a narrow range, which sorts most vectors out; at lower
ones only vectors long enough remain.  The rest is multiplied exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.llm.storage import stored

BUCKET = 1024
QUERY_BLOCK = 256
#: From this cosine on, coordinates rule out more vectors than lengths do.
NARROW = 0.9
_LAST = int(np.iinfo(np.int64).max)
#: A block of vectors of equal dimension, its columns as raw numbers.
BLOCKS = ("part int, block long, dimensions int, longest double, rows binary, ids binary, "
          "to_beat binary, vectors binary")


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``row``, ``vec_id``, ``length`` and ``vector`` with floor(scale * x) as x.

    Rows whose vector is null, empty or has null or non-finite parts are left out.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(
        F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (vectors.where(F.size("embedding") > 0).where(finite)
            .select(F.monotonically_increasing_id().alias("row"),
                    F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
            .withColumn("length", F.sqrt(F.aggregate(
                "vector", F.lit(0.0), lambda total, x: total + x * x))))


def _blocks(size: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            dimensions = np.array(batch.column("vector").value_lengths())
            for d in np.unique(dimensions):
                places = np.flatnonzero(dimensions == d)
                for low in range(0, len(places), size):
                    some = batch.take(pa.array(places[low:low + size]))
                    raw = lambda column: column.to_numpy(zero_copy_only=False).tobytes()
                    row = [0, number, int(d), some.column("length").to_numpy().max(),
                           raw(some.column("row")), raw(some.column("vec_id").fill_null(_LAST)),
                           raw(some.column("to_beat")), raw(some.column("vector").flatten())]
                    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.float64(), *[pa.binary()] * 4]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v], kind) for v, kind in zip(row, kinds)],
                        ["part", "block", "dimensions", "longest", "rows", "ids", "to_beat",
                         "vectors"])
                    number += 1
    return of


def _in_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """``vectors`` as blocks of up to ``size`` rows; without ``to_beat`` all scores count."""
    if "to_beat" not in vectors.columns:
        vectors = vectors.withColumn("to_beat", F.lit(float("-inf")))
    return stored(vectors.mapInArrow(_blocks(size), BLOCKS)
                  .withColumn("part", F.spark_partition_id()), "blocks")


def may_reach(query: np.ndarray, to_beat: float, bucket: np.ndarray,
              lengths: np.ndarray) -> np.ndarray:
    """Positions of the vectors that may reach a score, by the cheaper rule."""
    length = np.sqrt(query @ query)
    if to_beat <= 0 or length == 0:
        return np.arange(len(bucket))
    cosine = to_beat / (length * max(lengths.max(), 1e-300)) * (1 - 1e-9)
    if cosine > 1:
        return np.empty(0, np.int64)
    if cosine < NARROW:
        return np.flatnonzero(lengths * length >= to_beat * (1 - 1e-9))
    axis = np.abs(query).argmax()
    middle = query[axis] / length
    slack = np.sqrt((1 - cosine ** 2) * max(1 - middle ** 2, 0)) + 1e-9
    parts = bucket[:, axis] / np.maximum(lengths, 1e-300)
    high = 1.0 if middle > cosine else middle * cosine + slack
    low = -1.0 if middle < -cosine else middle * cosine - slack
    return np.flatnonzero((parts >= low - 1e-9) & (parts <= high + 1e-9))


def _search(k: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                d = batch.column("dimensions")[n].as_py()
                read = lambda name, kind: np.frombuffer(batch.column(name)[n].as_buffer(), kind)
                queries = read("q_vectors", np.float64).reshape(-1, d)
                bucket = read("vectors", np.float64).reshape(-1, d)
                lengths = np.sqrt((bucket ** 2).sum(axis=1))
                rows, ids = read("rows", np.int64), read("ids", np.int64)
                out = []
                for q, row, own, floor in zip(queries, read("q_rows", np.int64),
                                              read("q_ids", np.int64),
                                              read("q_to_beat", np.float64)):
                    places = may_reach(q, floor, bucket, lengths)
                    places = places[rows[places] != row]
                    scores = bucket[places] @ q
                    best = np.lexsort((ids[places], -scores))[:k]
                    out += [(int(row), int(own), int(ids[places[b]]),
                             min(max(int(scores[b]), -_LAST - 1), _LAST))
                            for b in best if scores[b] >= floor]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[c] for r in out], pa.int64()) for c in range(4)],
                    ["row", "query_id", "vec_id", "score"])
    return of


def _scores(queries: DataFrame, buckets: DataFrame, k: int) -> DataFrame:
    """The best ``k`` scores of every query in every bucket of its dimension.

    Each bucket is a key of its own, for which every query block gets a copy.
    """
    asked = queries.select("dimensions", *(F.col(c).alias(f"q_{c}")
                                           for c in ("rows", "ids", "to_beat", "vectors")))
    names = buckets.select("dimensions", "part", "block")
    pairs = asked.join(names, "dimensions").join(buckets, ["dimensions", "part", "block"])
    return pairs.mapInArrow(_search(k), "row long, query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``.  Components count as floor(``scale`` * x), and scores are exact
    while they stay below 2**53; scores beyond 64 bits count as the nearest such
    number.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, null last.  A
    query never meets its own row but does meet repetitions of it, and only
    vectors with as many components.  Invalid vectors take no part.
    """
    scaled = stored(scaled_vectors(vectors, scale), "vectors")
    buckets = _in_blocks(scaled.repartitionByRange(F.desc("length"))
                         .sortWithinPartitions(F.desc("length")), BUCKET)
    longest = buckets.groupBy("dimensions").agg(F.max_by(F.struct("part", "block"), "longest")
                                                .alias("top"))
    first = buckets.join(longest, "dimensions").where("part = top.part and block = top.block")
    queries = scaled.where(is_query)
    opening = _scores(_in_blocks(queries, QUERY_BLOCK), first.drop("top"), k)
    to_beat = opening.groupBy("row").agg(F.count("*").alias("n"), F.min("score").alias("s")).where(
        F.col("n") >= k).select("row", F.col("s").cast("double").alias("to_beat"))
    queries = queries.join(to_beat, "row", "left").withColumn(
        "to_beat", F.coalesce("to_beat", F.lit(float("-inf"))))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    no_id = lambda c: F.when(F.col(c) != _LAST, F.col(c))
    return (_scores(_in_blocks(queries, QUERY_BLOCK), buckets, k)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(no_id("query_id").alias("query_id"), "rank", no_id("vec_id").alias("vec_id"),
                    "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest products of every fiftieth vector of the embeddings table."""
    return top_products(spark.read.parquet(f"{folder}/embeddings.parquet"),
                        F.col("vec_id") % 50 == 0)

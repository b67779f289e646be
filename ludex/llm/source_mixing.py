"""Mixing the sources of a corpus in chosen proportions.

Every source gets a target number of words by its weight.  Its documents are
then taken 0, 1, 2, ... times so that each one's expected number of copies is
the same and the source's total meets the target.  Whole copies are certain;
the fractions left over are rounded dependently: a document and the lighter
ones of its group pass expected words between them, at random in the direction
that keeps every expectation, until one side is integral.  At most one document
of a group stays fractional, usually its lightest, and these are rounded
against each other up a tree of groups.  So a source misses its target by less
than one, mostly small, document.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.llm.storage import stored

#: Documents of one source that are rounded together, and groups that meet in one.
GROUP_ROWS = 5_000
FAN_IN = 64
#: A sources table up to this many rows is sent to every task.
BROADCAST_SOURCES = 100_000


def settle_equal(sizes: np.ndarray, part: float, chances: np.ndarray) -> np.ndarray:
    """Round equal fractions to 0 or 1, all but at most one, keeping the total size.

    ``sizes`` fall.  Each document in turn trades words with all lighter ones, whose
    common fraction moves the other way, until it or they are integral.
    """
    parts = np.zeros(len(sizes))
    lighter = float(sizes.sum())
    for i, (size, chance) in enumerate(zip(sizes.tolist(), chances.tolist())):
        lighter -= size
        up, down = min((1 - part) * size, part * lighter), min(part * size, (1 - part) * lighter)
        own = part
        if up + down:
            gain = up if chance * (up + down) < down else -down
            own, part = part + gain / size, part - gain / lighter
        parts[i] = _tidy(own)
        if 0 < parts[i] < 1 or not 0 < _tidy(part) < 1:
            parts[i + 1:] = round(part)
            break
    return parts


def settle_pairs(sizes: np.ndarray, parts: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Round any fractions to 0 or 1, all but at most one, keeping the total size.

    The document still open trades words with the next one until either is integral.
    """
    parts, a = parts.copy(), 0
    for b in range(1, len(parts)):
        up = min((1 - parts[a]) * sizes[a], parts[b] * sizes[b])
        down = min(parts[a] * sizes[a], (1 - parts[b]) * sizes[b])
        gain = up if chances[b] * (up + down) < down else -down
        parts[a] = _tidy(parts[a] + gain / sizes[a])
        parts[b] = _tidy(parts[b] - gain / sizes[b])
        if parts[a] in (0, 1):
            a = b
    return parts


def _tidy(part: float) -> float:
    return float(round(part)) if abs(part - round(part)) < 1e-9 else part


def _settle_group(group: pa.Table) -> pa.Table:
    group = group.sort_by([("size", "descending"), ("chance", "ascending"), ("doc_id", "ascending")])
    sizes, parts, chances = (group[c].to_numpy() for c in ("size", "part", "chance"))
    parts = (settle_equal(sizes, float(parts[0]), chances) if (parts == parts[0]).all()
             else settle_pairs(sizes, parts, chances))
    return group.set_column(group.schema.get_field_index("part"), "part", pa.array(parts))


def _chance(level: int, seed: int) -> Column:
    """A number from 0 to 1 that depends on the document and the level alone."""
    return F.pmod(F.xxhash64("doc_id", "size", F.lit(level), F.lit(seed)), F.lit(1 << 53)) / F.lit(
        float(1 << 53))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``docs``, ``target``.

    The sources, in code point order with null last, weigh ``weights`` in turn
    and share ``share`` times all words.  No target exceeds ``most`` times its
    source's words; what is cut off is shared again among the others.  The work
    after the first aggregation is on one row for each source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                           F.count("*").alias("docs"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                  (turn + 1).cast("int")))
               .withColumn("cap", F.col("source_size") * F.lit(float(most))))
    # By rising cap per weight, sources are full until the rest fits the level.
    fills = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = Window.unboundedPreceding, Window.unboundedFollowing
    everything = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = ((everything - F.coalesce(F.sum("cap").over(fills.rowsBetween(before, -1)), F.lit(0.0)))
             / F.sum("weight").over(fills.rowsBetween(0, after)))
    leveled = sources.withColumn("level", level).withColumn(
        "full", F.col("cap") <= F.col("level") * F.col("weight"))
    first_open = F.min(F.when(~F.col("full"), F.struct(
        F.col("cap") / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(
        Window.partitionBy())
    return leveled.withColumn("open", first_open).select(
        "source", "source_size", "docs",
        F.when(F.col("full"), F.col("cap")).otherwise(
            F.least("cap", F.col("open.level") * F.col("weight"))).alias("target"))


def word_count(text: str) -> Column:
    """Number of runs without ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def copies_to_take(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most: int = 2, seed: int = 1) -> DataFrame:
    """How often to take each document so that every source meets its target.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (both of the document's source) and ``copies`` (0 to ``most``) for every row.
    The result depends on the rows and the seed, not on how Spark deals them.
    Null texts and sources without words have size 0.  Rows without source form
    a source of their own; repeated rows are taken on their own.  Other columns
    are not read.
    """
    sizes = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                               word_count("text").alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, share, most), "targets")
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    group = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("docs") / F.lit(GROUP_ROWS)))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .drop("of").withColumn("whole", F.floor(expected))
            .withColumn("part", F.when(F.col("size") > 0, expected - F.col("whole")).otherwise(0.0))
            .withColumn("node", group).drop("docs"))
    is_open = (F.col("part") > 0) & (F.col("part") < 1)
    settled, level = [], 0
    while True:
        dealt = rows.where(is_open).withColumn("chance", _chance(level, seed))
        done = stored(dealt.groupBy("source", "node").applyInArrow(_settle_group, dealt.schema)
                      .drop("chance"), "copies")
        settled += [rows.where(~is_open), done.where(~is_open)]
        rows, level = done.where(is_open), level + 1
        if (rows.agg(F.max("node")).first()[0] or 0) == 0:
            break
        rows = rows.withColumn("node", F.floor(F.col("node") / F.lit(FAN_IN)))
    # One document of a source may be left; its own fraction decides.
    settled.append(rows.withColumn("part", (_chance(level, seed) < F.col("part")).cast("double")))
    taken = settled[0]
    for part in settled[1:]:
        taken = taken.unionByName(part)
    return taken.select("doc_id", "source", "size", "source_size", "target",
                        (F.col("whole") + F.col("part")).cast("long").alias("copies"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.

    Rows that share an id are all taken as often as the most taken of them.
    """
    copies = copies_to_take(docs, **options).groupBy("doc_id").agg(
        F.max("copies").cast("int").alias("copies")).where("copies > 0")
    times = "_".join(["copies", *docs.columns])  # unlike any column of docs
    return docs.join(copies.withColumnRenamed("copies", times), "doc_id").withColumn(
        times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents and report the words taken from each."""
    taken = copies_to_take(spark.read.parquet(f"{folder}/documents.parquet"))
    return taken.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source")

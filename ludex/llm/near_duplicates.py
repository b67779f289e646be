"""Near-duplicate documents by MinHash with one permutation.

Every text becomes a set of word shingles.  One hash of each shingle fills one
of ``BINS`` bins with its smallest value; empty bins borrow from a filled bin
picked by a fixed random order of their own (optimal densification).  Eight
bins make a band, and texts that agree in a whole band share a bucket.  With 64
bands a pair at similarity 0.8 is missed with a chance below 1 in 100,000.

Buckets give star-shaped candidate pairs: each member with the bucket's hub.
Candidates are confirmed on the full shingle sets.  Members that the hub does
not connect are then compared with the bucket's other components, where a
parity sketch rules out distant pairs without ever losing a link.  Equal sets collapse into one class
before any of this, so thousands of copies cost one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.batches import small_batches
from ludex.llm.components import connected_components
from ludex.llm.hashing import mix, shingle_hashes, word_hashes
from ludex.llm.storage import stored

BINS = 512
BAND = 8
SKETCH_BITS = 2048
_rng = np.random.Generator(np.random.PCG64(7))
_ORDER = np.argsort(_rng.random((BINS, BINS)), axis=1).astype(np.int16)
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(55)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles (none without words)."""
    return np.unique(shingle_hashes(word_hashes((text or "").encode()), size))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key for each band of a non-empty shingle set."""
    first = np.searchsorted(shingles, _EDGES)
    filled = np.diff(first, append=len(shingles)) > 0
    source = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    for width in (16, BINS):
        if len(empty):
            hit = filled[_ORDER[empty, :width]]
            pick = hit.argmax(axis=1)
            found = hit[np.arange(len(empty)), pick]
            source[empty[found]] = _ORDER[empty[found], pick[found]]
            empty = empty[~found]
    values = shingles[first[source]].reshape(-1, BAND)
    keys = np.arange(len(values), dtype=np.uint64)
    for column in values.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit for each hash slot: whether an odd number of shingles falls there.

    Two sketches never differ in more bits than their sets do in elements, so
    a pair with too many differing bits can be ruled out without its sets.
    """
    slots = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64),
                        minlength=SKETCH_BITS)
    return np.packbits((slots & 1).astype(np.uint8)).view(np.int64)


def _fingerprint(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _signatures(size: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, prints, bands, sketches = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), size)
                counts.append(len(shingles))
                prints.append(_fingerprint(shingles) if len(shingles) else None)
                bands.append(band_keys(shingles).view(np.int64) if len(shingles) else [])
                sketches.append(parity_sketch(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()),
                 pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "class", "bands", "sketch"])
    return of


def _sets(size: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints, sets = [], []
            for text, expected in zip(batch.column("text"), batch.column("class")):
                shingles = shingle_set(text.as_py(), size)
                if _fingerprint(shingles) == expected.as_py():
                    prints.append(expected.as_py())
                    sets.append(shingles.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(prints, pa.binary()), pa.array(sets, pa.list_(pa.int64()))],
                ["class", "shingles"])
    return of


def _shingle_sets(members: DataFrame, texts: DataFrame, classes: DataFrame,
                  size: int) -> DataFrame:
    """The full shingle set of every class in ``members``, read from one text each."""
    wanted = classes.join(members.select("class").distinct(), "class").select(
        "class", F.col("first_id").alias("_id"))
    return stored(texts.join(wanted, texts.doc_id.eqNullSafe(wanted["_id"]))
                  .select("class", "text")
                  .mapInArrow(_sets(size), "class binary, shingles array<long>")
                  .groupBy("class").agg(F.first("shingles").alias("shingles")), "shingles")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of classes that are similar on their full sets."""
    both = (pairs.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("sb")), "b"))
    shared = F.size(F.array_intersect("sa", "sb"))
    similar = (both.select("a", "b", shared.alias("shared"),
                           (F.size("sa") + F.size("sb")).alias("total"))
               .where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent))
    return stored(similar.select("a", "b"), "links")


def _split_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of buckets that still hold several components, with their roots."""
    rooted = members.select("bucket", "class", "n").join(
        roots.withColumnRenamed("node", "class"), "class", "left").select(
        "bucket", "class", "n", F.coalesce("root", "class").alias("root"))
    split = (rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low <> high").select("bucket"))
    return stored(rooted.join(split, "bucket"), "buckets")


def _links(members: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join all classes of a bucket which links can join.

    Every member is compared with its bucket's hub; what stays apart is then
    compared across components, as far as the sketches leave it possible.
    """
    close = f"least(n, m) * 100 >= greatest(n, m) * {percent}"
    hubs = members.groupBy("bucket").agg(F.min(F.struct("class", "n")).alias("hub")).select(
        "bucket", F.col("hub.class").alias("b"), F.col("hub.n").alias("m"))
    star = (members.join(hubs, "bucket").where("class <> b").where(close)
            .select(F.col("class").alias("a"), "b").distinct())
    links = _confirmed(star, sets, percent)
    members = _split_buckets(members, connected_components(links))
    members = stored(members.join(classes.select("class", "sketch"), "class"), "buckets")
    others = members.select("bucket", F.col("class").alias("b"), F.col("n").alias("m"),
                            F.col("root").alias("other_root"), F.col("sketch").alias("other"))
    differing = " + ".join(f"bit_count(sketch[{i}] ^ other[{i}])" for i in range(SKETCH_BITS // 64))
    alike = f"({differing}) * {100 + percent} <= (n + m) * {100 - percent}"
    rest = (members.alias("l").join(others.alias("r"), F.expr(
        f"l.bucket = r.bucket and root < other_root and {close} and {alike}"))
        .select(F.col("class").alias("a"), "b").distinct())
    return links.unionByName(_confirmed(stored(rest, "candidates"), sets, percent))


def near_duplicates(documents: DataFrame, shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` / 100, directly or through other documents.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Words are separated by ASCII white space, with A-Z lower-cased.  A text
    with fewer words than a shingle is one shingle; a text that is null or has
    no words has an empty set and stands alone.

    Returns one row for each input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` of the group) and ``kept``
    (``doc_id`` is that smallest one).  A row without ``doc_id`` is grouped by
    its text, is not kept, and has a null ``component_id`` if its whole group
    lacks ids.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(
        _signatures(shingle_words),
        "doc_id long, n_shingles long, class binary, bands array<long>, "
        "sketch array<long>"), "signatures")
    classes = stored(signed.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"),
        F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "classes")
    members = classes.select("class", "n", F.explode("bands").alias("bucket"))
    shared = (members.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"))
              .where("low <> high").select("bucket"))
    members = stored(members.join(shared, "bucket"), "buckets")
    sets = _shingle_sets(members, texts, classes, shingle_words)
    roots = connected_components(_links(members, classes, sets, percent))

    groups = classes.select("class", "first_id").join(
        roots.withColumnRenamed("node", "class"), "class", "left").select(
        "class", "first_id", F.coalesce("root", "class").alias("root"))
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_class = groups.join(smallest, "root").select("class", "component_id")
    return signed.select("doc_id", "n_shingles", "class").join(by_class, "class", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table on two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=2)

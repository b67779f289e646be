"""Remove passages that repeat an earlier document, byte for byte.

Windows of ``length`` bytes are compared by hashes that Spark sorts.  Each window
has an anchor: the smallest ``GRAM``-byte rank in it, which equal windows share
wherever they stand.  The windows of one anchor are first compared together, as
one longer string, and leave if no other document has their anchor or an earlier
one has the same string.  Only where strings differ around a shared anchor, as
at the edges of a copy, are they compared in smaller parts, and window by window
in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.llm.hashing import SpanHashes
from ludex.llm.storage import stored

GRAM = 16
#: Windows that are ranked together where those of a whole anchor differ.
PART = 6
#: Rows and bytes that Python hands to Spark together.
BATCH_ROWS, BATCH_BYTES = 50_000, 4_000_000


def anchored_runs(spans: SpanHashes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: its rank, first start, last start."""
    ranks = spans.windows(GRAM)
    reach = length - GRAM + 1
    if len(ranks) < reach:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    place_bits = np.uint64((1 << len(ranks).bit_length()) - 1)
    least = (ranks & ~place_bits) | np.arange(len(ranks), dtype=np.uint64)
    size = 1
    while size < reach:
        step = min(size, reach - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    anchors = (least & place_bits).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    return ranks[anchors[first]], first, np.append(first[1:], len(anchors)) - 1


def _ranked_runs(documents: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows for Spark to sort, from ``doc_id``, ``own``, ``whole``, ``ranks``,
    ``first`` and ``last`` of each document.

    What a document's rows share comes first, as that compresses best.
    """
    rows, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)],
                                          ["doc_id", "own", "rank", "whole", "run"])

    for doc_id, own, whole, ranks, first, last in documents:
        rows.append((np.full(len(ranks), doc_id), np.full(len(ranks), own), ranks.view(np.int64),
                     whole.view(np.int64), first << 8 | last - first))
        size += len(ranks)
        if size >= BATCH_ROWS:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def _runs(length: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, own, text in zip(batch.column("doc_id").to_pylist(),
                                         batch.column("own").to_pylist(), batch.column("text")):
                spans = SpanHashes(text.as_py().encode())
                ranks, first, last = anchored_runs(spans, length)
                yield doc_id, own, spans.of(first, last + length), ranks, first, last
    return lambda batches: _ranked_runs(of(batches))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    squeeze = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        texts = [squeeze.compress((t.as_py() or "").encode()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("own"), pa.array(texts, pa.binary())],
            ["doc_id", "own", "packed"])


def parts_of(spans: SpanHashes, runs: np.ndarray, length: int,
             width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs cut into parts of up to ``width`` windows: rank, first and last start.

    Cuts lie at fixed distances from a run's anchor, so equal windows fall into
    the same part; its rank is that of the bytes which all windows there share.
    """
    first, sizes = runs >> 8, (runs & 255) + 1
    reach = length - GRAM
    grams = spans.windows(GRAM)[first[:, None] + np.arange(reach + 1)]
    origin = np.repeat(first + grams.argmin(axis=1) - reach, sizes)
    starts = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    low = origin + (starts - origin) // width * width
    run = np.repeat(np.arange(len(runs)), sizes)
    new = np.flatnonzero((np.diff(low, prepend=-1 - length) != 0) | (np.diff(run, prepend=-1) != 0))
    last = starts[np.append(new[1:], len(starts)) - 1]
    return spans.of(low[new] + width - 1, low[new] + length), starts[new], last


def _parts(length: int, width: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, own, packed, runs in zip(
                    batch.column("doc_id").to_pylist(), batch.column("own").to_pylist(),
                    batch.column("packed"), batch.column("runs")):
                spans = SpanHashes(zstandard.decompress(packed.as_py()))
                ranks, first, last = parts_of(spans, runs.values.to_numpy(), length, width)
                yield doc_id, own, spans.of(first, last + length), ranks, first, last
    return lambda batches: _ranked_runs(of(batches))


def _shared(runs: DataFrame) -> DataFrame:
    """Runs whose rank occurs in several documents and that are ``repeated`` from
    an earlier one as a whole, or may be in part."""
    rank, string = Window.partitionBy("rank"), Window.partitionBy("rank", "whole")
    return (runs.repartition("rank")
            .sortWithinPartitions("rank", "whole")  # serves both windows
            .withColumns({"low": F.min("doc_id").over(rank), "high": F.max("doc_id").over(rank),
                          "one": F.min("whole").over(rank), "other": F.max("whole").over(rank),
                          "source": F.min("doc_id").over(string)})
            .where("low < high and (source < doc_id or one <> other)")
            .select("doc_id", "own", "run", (F.col("source") < F.col("doc_id")).alias("repeated")))


def removed_spans(size: int, runs: np.ndarray, length: int) -> np.ndarray:
    """Maximal spans (start, end) covered by the windows of ``runs``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs >> 8, 1)
    np.add.at(change, (runs >> 8) + (runs & 255) + length, -1)
    covered = np.cumsum(change[:-1]) > 0
    return np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(-1, 2)


def _cleaned(length: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, sizes, spans, texts, waiting = [], [], [], [], 0

        def cleaned() -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, spans)], dtype=np.int32)
            start, stop = np.concatenate(spans).T
            removed = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                [pa.array(start), pa.array(stop)], ["start", "stop"]))
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(sizes, pa.int64()), removed,
                 pa.array(texts, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

        for batch in batches:
            for doc_id, packed, runs in zip(batch.column("doc_id").to_pylist(),
                                            batch.column("packed"), batch.column("runs")):
                raw = zstandard.decompress(packed.as_py())
                found = (removed_spans(len(raw), runs.values.to_numpy(), length)
                         if runs.is_valid else np.empty((0, 2), np.int64))
                edges = [0, *found.ravel().tolist(), len(raw)]
                doc_ids.append(doc_id)
                sizes.append(len(raw))
                spans.append(found)
                texts.append(b"".join(raw[a:b] for a, b in zip(edges[0::2], edges[1::2])))
                waiting += len(raw) + 100
                if waiting >= BATCH_BYTES:
                    yield cleaned()
                    doc_ids, sizes, spans, texts, waiting = [], [], [], [], 0
        if doc_ids:
            yield cleaned()
    return of


def without_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """Each text without the bytes that lie in a string of ``length`` bytes which
    also starts in a document with a smaller ``doc_id``.

    Texts are judged as given, as UTF-8, and matches never cross documents.
    Returns ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept``
    bytes for each input row.  A null text is empty.  Rows without ``doc_id``
    stay whole and remove nothing elsewhere, as do rows with the same
    ``doc_id`` among themselves.
    """
    if not GRAM < length < 256:
        raise ValueError(f"length must lie between {GRAM} and 256")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.hash("text").cast("long").alias("own"), "text")
    schema = "doc_id long, own long, rank long, whole long, run long"
    found = stored(_shared(texts.where(
        f"doc_id is not null and octet_length(text) >= {length}").mapInArrow(_runs(length), schema)),
        "runs")
    packed = texts.mapInArrow(_pack, "doc_id long, own long, packed binary")
    by_document = lambda runs: runs.groupBy("doc_id", "own").agg(F.collect_set("run").alias("runs"))
    repeats = found.where("repeated")
    for width in (PART, 1):
        unclear = by_document(found.where("not repeated"))
        found = _shared(packed.join(unclear, ["doc_id", "own"]).mapInArrow(
            _parts(length, width), schema))
        repeats = repeats.unionByName(found.where("repeated"))
    repeats = by_document(repeats)
    return packed.join(repeats, ["doc_id", "own"], "left").mapInArrow(
        _cleaned(length), "doc_id long, n_bytes long, "
        "removed array<struct<start: long, stop: long>>, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of earlier ones."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_bytes",
        F.expr("aggregate(removed, 0L, (n, r) -> n + r.stop - r.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

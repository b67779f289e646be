"""Documents that hold passages of benchmark items, in any order.

A text and an item share seeds: runs of ``seed_words`` equal words.  Seeds on one
diagonal join into maximal matches.  Greedy string tiling then takes the longest
match, marks its words in both as used, cuts what overlaps and goes on until no
match of seed length is left.  The share of an item's words under tiles tells
how much of it a text repeats, even if its sentences were moved around.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.batches import small_batches
from ludex.llm.hashing import shingle_hashes, word_hashes
from ludex.llm.storage import stored

#: Everything but ASCII letters, digits and non-ASCII bytes separates words.
NO_WORD = np.ones(256, bool)
NO_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
#: Size of the bitmap of seeds (8 MB).
FILTER_BITS = 1 << 26


def tiles(item_words: int, text_words: int, at_item: np.ndarray, at_text: np.ndarray,
          seed_words: int) -> list[tuple[int, int, int]]:
    """Non-overlapping matches (item start, text start, words), longest first.

    ``at_item`` and ``at_text`` are the starts of all equal seeds.
    """
    order = np.lexsort((at_item, at_text - at_item))
    at_item, at_text = at_item[order], at_text[order]
    new = np.flatnonzero((np.diff(at_text - at_item, prepend=-2 ** 62) != 0)
                         | (np.diff(at_item, prepend=-2) != 1))
    lengths = np.diff(np.append(new, len(at_item))) + seed_words - 1
    heap = [(-int(n), int(i), int(t)) for n, i, t in zip(lengths, at_item[new], at_text[new])]
    heapq.heapify(heap)
    used_item, used_text, out = np.zeros(item_words, bool), np.zeros(text_words, bool), []
    while heap:
        n, i, t = heapq.heappop(heap)
        free = ~(used_item[i:i - n] | used_text[t:t - n])
        if free.all():
            used_item[i:i - n] = used_text[t:t - n] = True
            out.append((i, t, -n))
            continue
        edges = np.flatnonzero(np.diff(free, prepend=False, append=False))
        for a, b in zip(edges[0::2], edges[1::2]):
            if b - a >= seed_words:
                heapq.heappush(heap, (int(a - b), i + int(a), t + int(a)))
    return out


def _runs(text: str | None, sizes: list[int]) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes and places of all word runs of the given sizes, and the number of words."""
    words = word_hashes((text or "").encode(), NO_WORD)
    runs = [shingle_hashes(words, size) for size in sizes if size <= len(words)]
    if not runs:
        return np.empty(0, np.uint64), np.empty(0, np.int64), len(words)
    return np.concatenate(runs), np.concatenate([np.arange(len(r)) for r in runs]), len(words)


def _seeds(seed_words: int):
    """The seeds of each item; an item shorter than a seed is one seed."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for item, item_id, text in zip(*(batch.column(c) for c in ("item", "item_id", "text"))):
                words = word_hashes(text.as_py().encode(), NO_WORD)
                seeds, n = shingle_hashes(words, seed_words), len(words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item.as_py()] * len(seeds), pa.int64()),
                     pa.array([item_id.as_py()] * len(seeds), pa.int64()),
                     pa.array([n] * len(seeds), pa.int64()), pa.array(seeds.view(np.int64)),
                     pa.array(np.arange(len(seeds)))],
                    ["item", "item_id", "item_words", "seed", "at_item"])
    return of


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits that has a bit for every seed.

    It takes the same space whatever the number of seeds.
    """
    slot = F.col("seed").bitwiseAND(FILTER_BITS - 1)
    words = seeds.groupBy(F.shiftright(slot, 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(seed & 31 as int))")).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 32, np.uint32)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out


def _candidates(known: np.ndarray, sizes: list[int]):
    """The runs of each text that may be seeds."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for row, doc_id, text in zip(*(batch.column(c) for c in ("row", "doc_id", "text"))):
                runs, places, n = _runs(text.as_py(), sizes)
                slot = runs & np.uint64(FILTER_BITS - 1)
                hit = np.flatnonzero(known[(slot >> np.uint64(5)).astype(np.int64)]
                                     >> (slot & np.uint64(31)).astype(np.uint32) & np.uint32(1))
                if len(hit):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row.as_py()] * len(hit), pa.int64()),
                         pa.array([doc_id.as_py()] * len(hit), pa.int64()),
                         pa.array([n] * len(hit), pa.int64()), pa.array(runs[hit].view(np.int64)),
                         pa.array(places[hit])], ["row", "doc_id", "text_words", "seed", "at_text"])
    return of


def _tiled(seed_words: int, coverage: float):
    """The tiles of each pair of a text and an item, from their shared seeds."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for pair in range(len(batch)):
                doc_id, item_id, item_words, text_words = (
                    batch.column(c)[pair].as_py()
                    for c in ("doc_id", "item_id", "item_words", "text_words"))
                hits = batch.column("hits")[pair].values
                found = tiles(item_words, text_words, hits.field("at_item").to_numpy(),
                              hits.field("at_text").to_numpy(), min(seed_words, item_words))
                share = sum(n for _, _, n in found) / item_words
                if share >= coverage:
                    rows.append({"doc_id": doc_id, "item_id": item_id, "coverage": share, "tiles": [
                        {"item_word": i, "text_word": t, "words": n} for i, t, n in found]})
            tile = pa.struct([("item_word", pa.int64()), ("text_word", pa.int64()),
                              ("words", pa.int64())])
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()),
                ("tiles", pa.list_(tile))]))
    return of


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, seed_words: int = 5,
                      coverage: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item of which it repeats enough.

    Words are runs of letters and digits, with A-Z lower-cased.  Returns
    ``doc_id``, ``item_id``, ``coverage`` (the share of the item's words under
    tiles, at least ``coverage``) and the ``tiles`` as word positions.  An item
    shorter than a seed must occur in one piece, anywhere in the text.  Null or
    empty texts match nothing; repeated rows give repeated pairs.

    Seeds are joined by hash, so neither side has to fit into a task.  A bitmap
    of fixed size keeps most runs that are no seeds out of the join.
    """
    items = benchmark.where("length(text) > 0").select(
        F.monotonically_increasing_id().alias("item"),
        F.col("item_id").cast("long").alias("item_id"), "text")
    seeds = stored(items.mapInArrow(
        _seeds(seed_words),
        "item long, item_id long, item_words long, seed long, at_item long"), "benchmark_seeds")
    sizes = sorted(r[0] for r in seeds.select(
        F.least("item_words", F.lit(seed_words))).distinct().collect())
    texts = documents.select(F.monotonically_increasing_id().alias("row"),
                             F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = stored(texts.mapInArrow(
        _candidates(_seed_filter(seeds), sizes),
        "row long, doc_id long, text_words long, seed long, at_text long"), "seed_runs")
    pairs = runs.join(seeds, "seed").groupBy("row", "item").agg(
        *(F.first(c).alias(c) for c in ("doc_id", "item_id", "item_words", "text_words")),
        F.collect_list(F.struct("at_item", "at_text")).alias("hits"))
    # Each shared seed covers at most its own words, so pairs with too few can go untiled.
    enough = F.size(F.array_distinct("hits.at_item")) * seed_words >= F.col("item_words") * coverage
    return pairs.where(enough).mapInArrow(
        _tiled(seed_words, coverage), "doc_id long, item_id long, coverage double, "
        "tiles array<struct<item_word: long, text_word: long, words: long>>")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and its tiles."""
    return benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"),
                             spark.read.parquet(f"{folder}/benchmark.parquet"))

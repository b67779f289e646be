"""Token ids of a corpus in compressed shard files with random access.

A shard holds the ids of consecutive documents as a wavelet matrix: one plane of
bits for each binary digit of the ids, highest first, where every plane lists
the ids in the order left by sorting stably on the digits before it.  With a
running count of ones for each block of a plane, the file answers in place: the
id at a position, how often an id occurs before one, and where its n-th
occurrence stands.  Shards are rows of a Parquet table, which any store that
Spark reads can hold.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ludex.session import run_folder

BLOCK = 512
SHARD_TOKENS = 1 << 20
KEPT_WORDS = 700_000
#: Texts that are split into words together.
TEXTS = 200
SCHEMA = ("shard long, first_id long, tokens long, width int, doc_ids array<long>, "
          "doc_tokens array<long>, planes binary")


class WaveletMatrix:
    """Bit planes of ``length`` ids with rank and select support."""

    def __init__(self, planes: np.ndarray, length: int):
        self.planes, self.length = planes, length
        words = np.pad(planes, ((0, 0), (0, -planes.shape[1] % (BLOCK // 8))))
        ones = np.bitwise_count(words.reshape(len(planes), -1, BLOCK // 8)).sum(axis=2)
        self._before = np.concatenate(
            [np.zeros((len(planes), 1), np.int64), np.cumsum(ones, axis=1, dtype=np.int64)], axis=1)
        self._zeros = length - self._before[:, -1]

    @classmethod
    def of(cls, ids: np.ndarray, width: int) -> WaveletMatrix:
        planes = []
        for digit in reversed(range(width)):
            ones = (ids >> ids.dtype.type(digit)) & ids.dtype.type(1) != 0
            planes.append(np.packbits(ones))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(np.array(planes).reshape(width, -1), len(ids))

    def _bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(self.planes[plane], count=self.length).view(bool)

    def _rank(self, plane: int, position: int) -> int:
        """Ones of a plane before a position."""
        block = position // BLOCK
        rest = np.unpackbits(self.planes[plane, block * BLOCK // 8:-(-position // 8)],
                             count=position - block * BLOCK)
        return int(self._before[plane, block]) + int(rest.sum())

    def ids(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(self.length, np.uint32 if len(self.planes) > 16 else np.uint16)
        for plane in reversed(range(len(self.planes))):
            ones = self._bits(plane)
            zeros = int(self._zeros[plane])
            back = np.empty_like(values)
            back[~ones] = values[:zeros]
            back[ones] = values[zeros:] | values.dtype.type(1 << (len(self.planes) - 1 - plane))
            values = back
        return values

    def __getitem__(self, position: int) -> int:
        value = 0
        for plane in range(len(self.planes)):
            ones = self._rank(plane, position)
            one = self._rank(plane, position + 1) - ones
            value = 2 * value + one
            position = int(self._zeros[plane]) + ones if one else position - ones
        return value

    def count(self, value: int, stop: int | None = None) -> int:
        """Occurrences of an id before ``stop``."""
        start, stop = 0, self.length if stop is None else stop
        for plane in range(len(self.planes)):
            a, b = self._rank(plane, start), self._rank(plane, stop)
            if value >> (len(self.planes) - 1 - plane) & 1:
                start, stop = int(self._zeros[plane]) + a, int(self._zeros[plane]) + b
            else:
                start, stop = start - a, stop - b
        return stop - start

    def find(self, value: int, n: int) -> int:
        """Position of occurrence ``n`` (from 0) of an id, -1 if there are fewer."""
        if n >= self.count(value):
            return -1
        low, high = 0, self.length
        while low < high:
            middle = (low + high) // 2
            if self.count(value, middle + 1) > n:
                high = middle
            else:
                low = middle + 1
        return low


class _Words:
    """Ids of texts by word; each distinct word is encoded once.

    The tokenizer lower-cases, drops white space and never joins words across
    it, nor a letter with a full stop or comma after it.
    """

    def __init__(self, tokenizer: str):
        self._encoder = Tokenizer.from_str(tokenizer)
        self._encoder.encode_special_tokens = True
        self.width = max(self._encoder.get_vocab_size() - 1, 1).bit_length()
        self.dtype = np.uint16 if self.width <= 16 else np.uint32
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ends, self._ids = np.zeros(1, np.int64), np.empty(0, self.dtype)

    def _learn(self, words: list[str]) -> None:
        found = self._encoder.encode(words, is_pretokenized=True, add_special_tokens=False)
        sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words))))
        self._ends = np.append(self._ends, self._ends[-1] + np.cumsum(sizes))
        self._ids = np.append(self._ids, np.array(found.ids, self.dtype))

    def encode(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        """The ids of each text, followed by the end id."""
        # A fresh array: string functions misplace the texts of a slice.
        texts = pc.ascii_lower(pa.array(texts.to_pylist(), pa.large_string()).fill_null(""))
        split = pc.ascii_split_whitespace(
            pc.replace_substring_regex(texts, r"(\pL)([.,])", r"\1 \2"))
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > KEPT_WORDS:
            self._forget()
        places = list(map(self._known.get, distinct))
        new = [w for w, place in zip(distinct, places) if place is None]
        if new:
            self._learn(new)
            places = list(map(self._known.get, distinct))
        words = np.array(places, np.int64)[coded.indices.to_numpy()]
        starts = self._ends[words]
        ends = np.cumsum(self._ends[words + 1] - starts)
        begins = np.append(0, ends)[:-1]
        ids = self._ids[np.repeat(starts - begins, ends - begins)
                        + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.append(0, ends)[np.append(0, np.cumsum(split.value_lengths().to_numpy()))]
        return [np.append(ids[a:b], self.dtype(end_id)) for a, b in zip(cuts[:-1], cuts[1:])]


@lru_cache(maxsize=1)
def _words(tokenizer: str) -> _Words:
    return _Words(tokenizer)


def _write_shards(tokenizer: str, end_id: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(tokenizer)
        doc_ids, ids, number = [], [], 0

        def shard() -> pa.RecordBatch:
            sizes = [len(x) for x in ids]
            matrix = WaveletMatrix.of(np.concatenate(ids), words.width)
            row = {"shard": number, "first_id": doc_ids[0], "tokens": sum(sizes),
                   "width": words.width, "doc_ids": doc_ids, "doc_tokens": sizes,
                   "planes": matrix.planes.tobytes()}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("shard", pa.int64()), ("first_id", pa.int64()), ("tokens", pa.int64()),
                ("width", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                ("doc_tokens", pa.list_(pa.int64())), ("planes", pa.binary())]))

        size = 0
        for batch in batches:
            for low in range(0, len(batch), TEXTS):
                some = batch.slice(low, TEXTS)
                ids += words.encode(some.column("text"), end_id)
                doc_ids += some.column("doc_id").to_pylist()
                size += sum(len(x) for x in ids[-len(some):])
                if size >= SHARD_TOKENS:
                    yield shard()
                    doc_ids, ids, number, size = [], [], number + 1, 0
        if ids:
            yield shard()
    return of


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = 1) -> None:
    """Write the token ids of all documents, in ``doc_id`` order, to ``path``.

    Every document ends with ``end_id``.  A null or empty text is just that id.
    Rows without ``doc_id`` come first and repeated ids stand together, by
    text.  Each task writes shards of about ``SHARD_TOKENS`` ids; a shard never
    splits a document.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_write_shards(tokenizer, end_id), SCHEMA)
     .withColumn("part", F.spark_partition_id()).write.parquet(path))


def read_shard(row: dict) -> WaveletMatrix:
    """The wavelet matrix of one row of the token files."""
    planes = np.frombuffer(row["planes"], np.uint8).reshape(row["width"], -1)
    return WaveletMatrix(planes, row["tokens"])


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = read_shard(row).ids().astype("<u4")
            ends = np.cumsum(row["doc_tokens"])
            starts = ends - row["doc_tokens"]
            for low in range(0, len(ends), 256):
                part = slice(low, low + 256)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"][part], pa.int64()),
                    pa.array(row["start"] + starts[part], pa.int64()),
                    pa.array([ids[a:b].view(np.int32) for a, b in zip(starts[part], ends[part])],
                             pa.list_(pa.int32()))], ["doc_id", "start", "ids"])


def _with_starts(shards: DataFrame) -> DataFrame:
    """Add the number of ids in all earlier shards as ``start``."""
    order = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("part", "shard", F.coalesce(F.sum("tokens").over(order), F.lit(0))
                           .alias("start"))
    return shards.join(before, ["part", "shard"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    return _with_starts(spark.read.parquet(path)).mapInArrow(
        _read_documents, "doc_id long, start long, ids array<int>")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes())
                for ids in batch.column("ids")]
        sizes = pc.list_value_length(batch.column("ids")).cast(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), sizes, pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token files and describe each document as read back."""
    path = run_folder(spark, "tokens")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_token_files(spark, path).mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")

"""Byte-level BPE token ids of whole texts, and the bytes back from the ids.

A long text is cut into chunks that overlap, so that several tasks can split it
into pre-tokens at once.  Each chunk starts in the dark, but once two
neighbouring chunks agree on a pre-token boundary they agree from there on;
the first such place in their overlap is where the text is divided for
encoding.  From the first overlap without one, the rest of the text is encoded
in one piece.  A short text is a single chunk and needs no stitching.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.batches import small_batches
from ludex.llm.storage import stored

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 32_768
OVERLAP = 512
_SPLIT = regex.compile(PATTERN)


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
        base64.b64decode(token): int(rank) for token, rank in pairs})


def boundaries(text: str, start: int, stop: int) -> list[int]:
    """Pre-token starts in ``[start, stop)`` that do not follow white space.

    How a run of white space splits depends on what comes after it, so a text
    is only divided in front of such runs or between other characters.
    """
    return [m.start() for m in _SPLIT.finditer(text)
            if start <= m.start() < stop and m.start() and not text[m.start() - 1].isspace()]


def _overlap_boundaries(chunk: int, overlap: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            heads, tails = [], []
            for part, text in zip(batch.column("part").to_pylist(), batch.column("text")):
                found = boundaries(text.as_py(), 0, chunk + overlap)
                heads.append([part * chunk + p for p in found if p < overlap])
                tails.append([part * chunk + p for p in found if p >= chunk])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("part"), pa.array(heads, pa.list_(pa.int64())),
                 pa.array(tails, pa.list_(pa.int64()))], ["row", "part", "head", "tail"])
    return of


def _encode(ranks: bytes):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in small_batches(batches):
            ids = [encoding.encode_to_numpy(text.as_py() or "", disallowed_special=())
                   .astype(np.int32) for text in batch.column("text")]
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(ids, pa.list_(pa.int32()))],
                [*names, "ids"])
    return of


def _decode(ranks: bytes):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in small_batches(batches):
            texts = [encoding.decode_bytes(ids.values.to_numpy().tolist() if ids.is_valid else [])
                     for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])
    return of


def encode(documents: DataFrame, ranks_file: str, chunk: int = CHUNK,
           overlap: int = OVERLAP) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every row of ``documents``.

    The ids are those of the whole text, however it was cut.  A null or empty
    text has no ids; repeated rows and rows without ``doc_id`` are kept; other
    columns are ignored.  ``ranks_file`` is read once, where this is called.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    texts = documents.select("doc_id", "text")
    key = documents.schema["doc_id"].dataType.simpleString()
    whole = (texts.where(F.coalesce(F.length("text"), F.lit(0)) <= chunk)
             .mapInArrow(_encode(ranks), f"doc_id {key}, ids array<int>"))

    # Stored, as row numbers can differ each time a plan runs.
    long = stored(texts.where(F.length("text") > chunk).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "long_texts")
    parts = long.select("row", "text", F.explode(F.expr(
        f"sequence(0, cast((length(text) - 1) div {chunk} as int))")).alias("part")).select(
        "row", "part", F.expr(f"substring(text, part * {chunk} + 1, {chunk + overlap})").alias("text"))
    marks = parts.repartition("row", "part").mapInArrow(
        _overlap_boundaries(chunk, overlap),
        "row long, part int, head array<bigint>, tail array<bigint>")
    cuts = marks.groupBy("row").agg(F.expr(
        "array_sort(collect_list(struct(part, head, tail)))").alias("m")).select("row", F.expr(
            "transform(sequence(1, size(m)), i -> if(i = size(m), null, "
            "array_min(array_intersect(m[i - 1].tail, m[i].head))))").alias("cuts")).select(
        "row", F.expr("concat(array(0L), slice(cuts, 1, "
                      "cast(array_position(transform(cuts, c -> c is null), true) as int) - 1))")
        .alias("cuts"))
    pieces = long.join(cuts, "row").select("row", "doc_id", "text", "cuts",
                                           F.posexplode("cuts").alias("piece", "start")).select(
        "row", "doc_id", "piece", F.expr(
            "substring(text, cast(start + 1 as int), cast(coalesce(get(cuts, piece + 1), "
            "length(text)) - start as int))").alias("text"))
    joined = (pieces.repartition("row", "piece")
              .mapInArrow(_encode(ranks), f"row long, doc_id {key}, piece int, ids array<int>")
              .groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.expr(
                  "flatten(transform(array_sort(collect_list(struct(piece, ids))), p -> p.ids))")
                  .alias("ids")).select("doc_id", "ids"))
    return whole.unionByName(joined)


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with the bytes that its ``ids`` stand for as ``decoded``.

    Null ids give no bytes.  The bytes are whole even where a text would not be
    valid UTF-8.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decode(ranks), f"{fields}, decoded binary")


def document_byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded bytes."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
    return decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

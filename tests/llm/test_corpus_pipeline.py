"""Stages of the corpus pipeline on rows with missing and repeated ids."""

from __future__ import annotations

import collections
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def _prose(seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeioulnrst", k=6)) for _ in range(60))


def _kept(stage, spark, rows: list[tuple], folder: str = "") -> collections.Counter:
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return collections.Counter(tuple(r) for r in out.collect())


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = map(_prose, range(4))
    rows = [(5, a, "x"), (2, a, "x"), (None, a, "x"), (7, b, "x"), (7, b, "x"),
            (None, c, "x"), (None, c, "x"), (5, d, "x"), (8, None, "x"), (None, None, "x")]
    assert _kept(corpus_pipeline.keep_one_of_each_group, spark, rows) == collections.Counter(
        [(2, a, "x"), (7, b, "x"), (None, c, "x"), (5, d, "x"), (8, None, "x"), (None, None, "x")])


def test_rows_with_benchmark_text_go_whatever_their_id(spark, tmp_path):
    item, clean, other = map(_prose, range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    rows = [(None, item, "x"), (3, "so " + item, "x"), (3, clean, "x"), (None, other, "x")]
    assert _kept(corpus_pipeline.drop_benchmark_texts, spark, rows, str(tmp_path)) == (
        collections.Counter([(3, clean, "x"), (None, other, "x")]))

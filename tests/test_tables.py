"""Stored tables: replacement, new columns, descriptions, failed writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ludex.plans.refresh import ChosenLoad, load_source_tables_into
from ludex.plans.tables import TableStore
from ludex.sources import Catalog


def _store(spark, tmp_path, name):
    return TableStore(spark, str(tmp_path / name), f"test_{name}")


def test_replace_accepts_new_columns_and_describes(spark, tmp_path):
    store = _store(spark, tmp_path, "a")
    first = spark.createDataFrame([(1, "x")], "id BIGINT, name STRING")
    store.overwrite("t", first, "first version", {"id": "the key"})
    second = first.withColumn("extra", F.lit(2.5))
    got = store.overwrite("t", second, "second version", {"extra": "added later"})
    assert got.columns == ["id", "name", "extra"]
    assert [tuple(r) for r in got.collect()] == [(1, "x", 2.5)]
    described = store.descriptions("t")
    assert described[""] == "second version" and described["extra"] == "added later"
    with pytest.raises(ValueError):
        store.overwrite("t", second, column_descriptions={"missing": "no such column"})


def test_replacing_a_table_never_drops_it(spark, tmp_path, monkeypatch):
    store = _store(spark, tmp_path, "d")
    rows = lambda n: spark.createDataFrame([(n, "x")], "id BIGINT, name STRING")
    store.overwrite("t", rows(1), "one", {"id": "the key"}, source_loads={"games": "1", "genres": "1"})
    before = store.read("t")
    monkeypatch.setattr(store, "_register", None)  # would drop the table first
    got = store.overwrite("t", rows(2), source_loads={"games": "2"})
    assert [r["id"] for r in got.collect()] == [2] and [r["id"] for r in before.collect()] == [1]
    assert store.source_loads("t") == {"games": "2"}
    assert store.descriptions("t") == {"id": None, "name": None}
    monkeypatch.undo()
    retyped = store.overwrite("t", rows(3).withColumn("id", F.col("id").cast("string")))
    assert [tuple(r) for r in retyped.collect()] == [("3", "x")]


def test_failed_write_keeps_previous_version(spark, tmp_path):
    store = _store(spark, tmp_path, "b")
    store.overwrite("t", spark.createDataFrame([(1,)], "id BIGINT"))
    # Made-up bad data: the ANSI cast of 'x' fails while the new version is written.
    bad = spark.createDataFrame([("x",)], "v STRING").select(F.col("v").cast("bigint").alias("id"))
    with pytest.raises(Exception):
        store.overwrite("t", bad)
    assert [r["id"] for r in store.read("t").collect()] == [1]


def test_table_without_finished_load_is_skipped(spark, tmp_path):
    store = _store(spark, tmp_path, "c")
    genres = spark.createDataFrame([(1, "A", "1.1")], "id BIGINT, name STRING, _dlt_load_id STRING")
    cat = Catalog(spark, tables={"genres": genres, "platforms": genres})
    store.overwrite("platforms", genres.withColumn("name", F.lit("kept")))
    report = load_source_tables_into(store, cat, {"genres": ChosenLoad("genres", "1.1"),
                                                  "platforms": ChosenLoad("platforms", None)})
    assert {r["table_name"]: r["status"] for r in report} == {"genres": "loaded",
                                                             "platforms": "skipped"}
    assert [r["name"] for r in store.read("platforms").collect()] == ["kept"]
    assert [r["name"] for r in store.read("genres").collect()] == ["A"]

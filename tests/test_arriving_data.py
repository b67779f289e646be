"""Data that arrives late, in pieces, or in place of older data."""

from __future__ import annotations

import datetime as dt
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import copy_tables
from ludex.plans import models, refresh, serving, summaries
from ludex.plans.tables import store_for
from ludex.sources.api_pages import FETCH_LOAD_ID
from ludex.sources.catalog import GAMES, Catalog
from ludex.streaming import jobs


def _games(spark, sf001):
    games = spark.read.parquet(f"{sf001}/games.parquet")
    first = games.orderBy("id").first()

    def of(rows):
        """(id, load, name) as full game rows."""
        new = spark.createDataFrame(rows, "id long, _dlt_load_id string, name string")
        rest = [F.lit(first[c]).cast(games.schema[c].dataType).alias(c)
                for c in games.columns if c not in new.columns]
        return new.select("*", *rest).select(games.columns)
    return of


def test_an_interrupted_attempt_does_not_count(spark, tmp_path):
    folder = str(tmp_path / "sink")
    spark.range(3).write.parquet(f"{folder}/epoch=0/attempt=0")
    jobs.epoch_sink(folder, lambda batch: batch)(spark.range(10), 0)
    jobs.epoch_sink(folder, lambda batch: batch)(spark.range(10), 0)
    assert jobs._epochs(spark, folder, "id BIGINT, epoch INT").count() == 10


def test_a_table_replaced_in_place_is_seen(spark, sf001, tmp_path):
    games = _games(spark, sf001)
    path = tmp_path / "games.parquet"
    for load in ("10.0", "20.0"):
        written = str(tmp_path / load)
        games([(1, load, "x")]).coalesce(1).write.parquet(written)
        shutil.copy(next((tmp_path / load).glob("part-*")), path)
        spark.catalog.refreshByPath(str(path))
        assert Catalog(spark, str(tmp_path)).newest(GAMES).count() == 1


def test_an_empty_later_page_replaces_the_earlier_one(spark, tmp_path):
    # API responses made up for this test.
    at = [dt.datetime(2026, 3, 4, hour) for hour in (4, 5)]
    rows = [(1, "games", 0, 500, at[0], 200, '[{"id": 1}]'), (2, "games", 0, 500, at[1], 200, "[]")]
    table = str(tmp_path / "responses")
    for row in rows:
        spark.createDataFrame([row], "request_id long, resource string, request_offset long, "
                              "request_limit int, fetched_at timestamp, http_status int, body string"
                              ).coalesce(1).write.mode("append").parquet(table)
    jobs.run_available(jobs.start_page_landing(spark, table, str(tmp_path / "work"), 1))
    assert jobs.landed_page_records(spark, str(tmp_path / "work")).count() == 0


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    source = spark.read.parquet(f"{sf001}/popularity_primitives.parquet").limit(500)
    source.repartition(3).write.parquet(str(tmp_path / "popularity_primitives.parquet"))
    assert jobs.stream_popularity_latest_upsert(spark, str(tmp_path)).count() == (
        source.select("id").distinct().count())


def test_games_alone_are_enough_for_a_rating_histogram(spark, sf001, tmp_path):
    shutil.copyfile(f"{sf001}/games.parquet", tmp_path / "games.parquet")
    assert summaries.rating_histogram(spark, str(tmp_path)).count() > 0


def test_a_newer_load_rebuilds_the_stored_dashboard(spark, sf001, tmp_path):
    root = str(tmp_path / "landed")
    copy_tables(sf001, root)
    before = models.stored_dashboard(spark, root).count()
    assert models.stored_dashboard(spark, root).inputFiles() == (
        models.stored_dashboard(spark, root).inputFiles())
    games = pq.read_table(f"{root}/games.parquet")
    place = games.schema.get_field_index("_dlt_load_id")
    ids = pa.array(["1999999999.5"] * 5, games.schema.field(place).type)
    newer = games.slice(0, 5).set_column(place, games.schema.field(place), ids)
    pq.write_table(pa.concat_tables([games, newer]), f"{tmp_path}/games.parquet")
    shutil.copy(f"{tmp_path}/games.parquet", f"{root}/games.parquet")
    spark.catalog.refreshByPath(f"{root}/games.parquet")
    assert models.stored_dashboard(spark, root).count() <= 5 < before


def test_a_refresh_of_the_served_tables_reaches_the_screens(spark, sf001, tmp_path):
    root = str(tmp_path / "landed")
    copy_tables(sf001, root)
    serving.serving_frame(spark, root).count()
    store = store_for(spark, root)
    refresh.refresh_catalog(spark, root, store=store)
    shown = {r["id"] for r in serving.serving_frame(spark, root).select("id").collect()}
    assert store.source_loads("games_dashboard")["games"] == FETCH_LOAD_ID
    assert shown == {r["id"] for r in store.read("games").select("id").collect()}


def test_new_loads_rebuild_all_models(spark, sf001):
    log = jobs.stream_refresh_on_new_load(spark, sf001)
    assert log.where("chosen_load_id is not null").count() > 0
    built = [d.name for d in spark.catalog.listDatabases("ludex_watch_*")]
    assert any({"games_dashboard", "site_popularity", "store_popularity"}
               <= {t.name for t in spark.catalog.listTables(d)} for d in built)


def test_loading_reports_the_load_of_each_table(spark, sf001):
    refresh.load_source_tables(spark, sf001)
    store = store_for(spark, sf001)
    report = {r["table_name"]: r["load_id"] for r in store.read("load_report").collect()}
    used = {r["_dlt_load_id"] for r in store.read("games").select("_dlt_load_id").distinct().collect()}
    assert used == {report["games"]}

"""Jobs that compare loads or keep several of them, on rows built here."""

from __future__ import annotations

import json

import pytest

from compare import copy_tables, rows_of
from ludex.plans import lost_games, models, refresh
from ludex.plans.tables import TableStore
from ludex.session import run_folder
from ludex.sources import Catalog, api_pages

GAME = "id BIGINT, name STRING, updated_at BIGINT, checksum STRING, genres STRING, _dlt_load_id STRING"
PAGE = ("request_id BIGINT, resource STRING, request_offset BIGINT, fetched_at BIGINT, "
        "http_status INT, body STRING")


def page(number, ids, resource="games", **fields):
    return (number, resource, number * 500, number, 200, json.dumps([{"id": i, **fields} for i in ids]))


def test_lost_games_against_a_walk_over_all_pages(spark):
    spans = [[1, 2, 5], [300_000, 300_004], [], [600_000, 900_000]]
    pages = [page(n, ids) for n, ids in enumerate(spans)]
    held = [0, 1, 3, 4, 7, 299_999, 300_002, 300_005, 700_000, 900_001, 2_000_000]
    games = [(i, f"g{i}", 1, "c", None, "2.0") for i in [*held, None]] + [(8, "old", 1, "c", None, "1.0")]
    cat = Catalog(spark, tables={"games": spark.createDataFrame(games, GAME),
                                 "api_responses": spark.createDataFrame(pages, PAGE)})
    expected = []
    for i in held:
        if any(i in ids for ids in spans):
            continue
        skipped = not any(ids and min(ids) < i < max(ids) for ids in spans)
        before = [n * 500 for n, ids in enumerate(spans) if ids and max(ids) < i]
        expected.append((i, f"g{i}", skipped, max(before, default=0) if skipped else None))
    assert sorted(map(tuple, lost_games.lost_games_of(cat).collect())) == expected


def test_backfill_rebuilds_one_load_and_keeps_the_others(spark, sf001):
    every = models.dashboard_backfill(spark, sf001)
    before = rows_of(every.toPandas())
    cat = Catalog(spark, sf001)
    loads = cat.loads("games")
    assert {r[0] for r in every.select("load_id").distinct().collect()} == {x.id for x in loads}
    newest = every.where(every.load_id == loads[-1].id).drop("load_id")
    assert rows_of(newest.toPandas()) == rows_of(models.games_dashboard_of(cat).toPandas())

    def files():
        return {f for f in models.dashboard_backfill(spark, sf001, [loads[0].id]).inputFiles()}

    first, second = files(), files()
    assert first & second and first - second  # only the chosen load was written anew
    assert rows_of(models.dashboard_backfill(spark, sf001, []).toPandas()) == before


def test_keys_that_differ_only_in_case_land_as_separate_columns(spark):
    body = json.dumps([{"id": 1, "name": "a", "Name": "b"}])
    pages = spark.createDataFrame([(1, "genres", 0, 1, 200, body)], PAGE)
    folders = refresh.land_fetch(pages, run_folder(spark, "landing"), "3.0")
    row = spark.read.parquet(folders["genres"]).first().asDict()
    assert (row["name"], row["Name_2"]) == ("a", "b")


def test_landing_a_fetch_again_gives_the_same_report(spark, sf001):
    first = rows_of(refresh.land_daily_fetch(spark, sf001).toPandas())
    assert first and rows_of(refresh.land_daily_fetch(spark, sf001).toPandas()) == first


def test_every_landed_fetch_counts(spark, sf001, tmp_path):
    root = str(tmp_path / "landed")
    copy_tables(sf001, root)
    first = {r["table_name"]: r for r in refresh.land_daily_fetch(spark, root).collect()}
    second = {r["table_name"]: r for r in refresh.land_daily_fetch(spark, root, "1772700000.5").collect()}
    for table, row in second.items():
        assert row["table_loads"] == first[table]["table_loads"] + 1
        assert row["table_rows"] == first[table]["table_rows"] + row["landed_rows"]


def test_refreshed_screens_show_the_fetched_games(spark, sf001):
    store = TableStore(spark, run_folder(spark, "screens"), "ludex_test_screens")
    rows = refresh.refresh_served_screens(spark, sf001, store=store)
    fetched = api_pages.extract_api_pages(spark, sf001)
    assert ({r.id for r in rows.select("id").collect()}
            == {r.id for r in fetched.select("id").collect()})
    assert rows.select("load_timestamp").distinct().count() == 1
    assert store.exists("refresh_report")

"""The models against their reference SQL, and edge rows with known results."""

from __future__ import annotations

import datetime as dt

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, plan_text
from conftest import duck_views
from ludex.plans import models
from ludex.sources import Catalog

CASES = [
    ("site_popularity", models.site_popularity_of, models.SITE_POPULARITY_SQL),
    ("store_popularity", models.store_popularity_of, models.STORE_POPULARITY_SQL),
    ("genre_names", models.genre_names_of, models.GENRE_NAMES_SQL),
    ("platform_names", models.platform_names_of, models.PLATFORM_NAMES_SQL),
    ("games_dashboard", models.games_dashboard_of, models.GAMES_DASHBOARD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_reference_sql(spark, folder, name, build, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(build(Catalog(spark, root)), duck_views(root).execute(sql).df())


GAME_COLS = ("id BIGINT, name STRING, first_release_date BIGINT, created_at BIGINT, "
             "updated_at BIGINT, cover STRING, parent_game BIGINT, url STRING, "
             "game_type BIGINT, game_status BIGINT, genres STRING, platforms STRING, "
             "hypes BIGINT, rating DOUBLE, rating_count BIGINT, total_rating DOUBLE, "
             "total_rating_count BIGINT, aggregated_rating DOUBLE, "
             "aggregated_rating_count BIGINT, checksum STRING, _dlt_load_id STRING")


def edge_catalog(spark):
    """Hand-written rows covering the corner cases of the dashboard."""
    L = "1735704000.5"

    def g(id_, name, frd, cover, gtype, gstatus, genres, platforms, hypes, rating, rc,
          load=L):
        return (id_, name, frd, 1, 1, cover, None, None, gtype, gstatus, genres, platforms,
                hypes, rating, rc, None, None, None, None, "c", load)

    games = spark.createDataFrame([
        g(1, "Star Quest", 946684800, '{"id":10,"image_id":"co1"}', 0, None, "[2,1]", "[6]",
          None, 80.25, 100),
        g(2, "star.fall", 1735689599, None, 1, 2, "[1,99]", "[]", 5, 100.0, 0),
        g(3, "Today", 1735775999, '{"id":30}', 9, 9, "[99]", None, 900, 0.0, 100),
        g(4, "Tomorrow", 1735776000, "{bad", None, 0, "[1,1]", "[6,48]", 40, None, None),
        g(6, None, -1, None, 0, None, None, None, None, 50.0, 7),
        g(7, "Twin", None, None, 0, None, "[1,2]", None, None, 70.0, 3),
        g(7, "Twin", None, None, 0, None, "[1,2]", None, None, 70.0, 3),
        g(8, "Clash", None, None, 0, None, None, None, None, 10.0, 1),
        g(8, "Clash", None, None, 0, None, None, None, None, 20.0, 1),
        g(9, "Old load only", None, None, 0, None, None, None, None, 1.0, 1,
          load="1735704000.10"),
    ], GAME_COLS)
    pop = spark.createDataFrame([
        (1, 1, 5, 0.2, L), (1, 1, 5, 0.7, L), (1, 121, 1, 0.4, L), (2, 1, 1, 0.9, L),
        (3, 14, 5, 0.5, L), (77, 121, 4, 0.1, L), (None, 121, 2, 0.3, L),
        (1, 121, 1, 9.9, "1735704000.10"),
    ], "game_id BIGINT, external_popularity_source BIGINT, popularity_type BIGINT, "
       "value DOUBLE, _dlt_load_id STRING")
    genres = spark.createDataFrame([(1, "Puzzle", L), (2, "Racing", L)],
                                   "id BIGINT, name STRING, _dlt_load_id STRING")
    platforms = spark.createDataFrame([(6, "PC", L), (48, "Console", L)],
                                      "id BIGINT, name STRING, _dlt_load_id STRING")
    types = spark.createDataFrame([(0, "Main", L), (1, "DLC", L)],
                                  "id BIGINT, type STRING, _dlt_load_id STRING")
    statuses = spark.createDataFrame([(0, "Released", L), (2, "Alpha", L)],
                                     "id BIGINT, status STRING, _dlt_load_id STRING")
    return Catalog(spark, tables={"games": games, "popularity_primitives": pop,
                                  "genres": genres, "platforms": platforms,
                                  "game_types": types, "game_statuses": statuses})


def test_newest_load_is_numeric(spark):
    cat = edge_catalog(spark)
    # '.5' is newer than '.10' numerically, though not as text.
    assert cat.newest_load("games").id == "1735704000.5"
    ids = {r["id"] for r in models.games_dashboard_of(cat).collect()}
    assert 9 not in ids


def test_dashboard_edge_rows(spark):
    rows = models.games_dashboard_of(edge_catalog(spark)).collect()
    assert len(rows) == 8
    by_id = {}
    for r in rows:
        by_id.setdefault(r["id"], []).append(r)
    one = by_id[1][0]
    assert one["first_release_date"] == dt.date(2000, 1, 1)
    assert one["cover_url"].endswith("/co1.jpg")
    assert one["game_type_name"] == "Main"
    assert (one["game_status_id"], one["game_status_name"]) == (0, "Released")
    assert one["genre_names"] == "Racing, Puzzle"
    assert one["platform_names"] == "PC"
    assert one["store_24h_peak_players_score"] == 0.7
    assert one["site_visits_score"] == 0.4
    assert one["load_timestamp"] == dt.datetime(2025, 1, 1, 4, 0)
    two = by_id[2][0]
    assert two["genre_names"] == "Puzzle" and two["platform_names"] is None
    assert two["cover_url"] == models.COVER_PLACEHOLDER_URL
    assert all(two[c] is None for c in models.STORE_SCORE_COLUMNS)
    three = by_id[3][0]
    assert three["game_type_name"] is None and three["game_status_name"] is None
    assert three["first_release_date"] == dt.date(2025, 1, 1)
    four = by_id[4][0]
    assert four["genre_names"] == "Puzzle, Puzzle"
    assert four["platform_names"] == "PC, Console"
    assert four["cover_url"] == models.COVER_PLACEHOLDER_URL
    assert by_id[6][0]["first_release_date"] == dt.date(1969, 12, 31)
    assert len(by_id[7]) == 1 and by_id[7][0]["genre_names"] == "Puzzle, Puzzle, Racing, Racing"
    assert len(by_id[8]) == 2


def test_pivots_edge_rows(spark):
    cat = edge_catalog(spark)
    site = {r["game_id"]: r for r in models.site_popularity_of(cat).collect()}
    assert site[1]["site_visits_score"] == 0.4
    assert site[77]["site_played_score"] == 0.1
    assert site[None]["site_playing_score"] == 0.3
    store = {r["game_id"]: r for r in models.store_popularity_of(cat).collect()}
    assert store[1]["store_24h_peak_players_score"] == 0.7
    assert all(store[2][c] is None for c in models.STORE_SCORE_COLUMNS)
    assert 3 not in store


def test_non_integer_genre_id_fails(spark):
    cat = edge_catalog(spark)
    bad = cat.table("games").limit(1).withColumn("genres", F.lit('[1,"x"]'))
    with pytest.raises(Exception):
        models.genre_names_of(Catalog(spark, tables={**cat._frames, "games": bad})).collect()


def test_pivot_single_shuffle(spark, sf001):
    plan = plan_text(models.site_popularity_of(Catalog(spark, sf001)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_newest_load_filter_and_pruning_reach_the_scan(spark, sf001):
    cat = Catalog(spark, sf001)
    plan = plan_text(models.site_popularity_of(cat), "formatted")
    newest = cat.newest_load("popularity_primitives").id
    assert f"EqualTo(_dlt_load_id,{newest})" in plan
    assert "EqualTo(external_popularity_source,121)" in plan
    assert "ReadSchema: struct<game_id:bigint,external_popularity_source:bigint," \
           "popularity_type:bigint,value:double,_dlt_load_id:string>" in plan


def test_dashboard_has_no_python_and_broadcasts_small_lookups(spark, sf001):
    plan = plan_text(models.games_dashboard_of(Catalog(spark, sf001)))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan
    assert plan.count("BroadcastExchange") >= 3


def test_non_integer_genre_id_fails_without_ansi(spark):
    cat = edge_catalog(spark)
    bad = cat.table("games").limit(1).withColumn("genres", F.lit('[1,"x"]'))
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            models.genre_names_of(Catalog(spark, tables={**cat._frames, "games": bad})).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_screens_on_edge_rows(spark):
    import datetime as dt
    from ludex.plans import serving
    dash = models.games_dashboard_of(edge_catalog(spark))
    frame = dash.select(*serving.SERVING_COLUMNS)
    as_of = dt.date(2025, 1, 1)
    popular = [r["id"] for r in serving.popular_games_of(frame).collect()]
    assert popular == [1, 3, 7, 8, 8, 2]
    # The search term is a regular expression: 'star.' also matches 'star quest'.
    found = sorted(r["id"] for r in serving.popular_games_of(frame, search="STAR.").collect())
    assert found == [1, 2]
    literal = sorted(r["id"] for r in serving.search_titles_literal_of(frame, "STAR.").collect())
    assert literal == [2]
    upcoming = [r["id"] for r in serving.upcoming_releases_of(frame, as_of=as_of).collect()]
    assert upcoming == [4]
    summary = serving.catalog_summary_of(frame, as_of=as_of).first()
    assert summary["last_update"] == "2025-01-01 04:00 UTC"
    assert summary["games"] == 8
    assert summary["ratings"] == 100 + 0 + 100 + 7 + 3 + 1 + 1
    assert summary["max_upcoming_hypes"] == 40
    labels = {r["id"]: r["rating_label"] for r in serving.game_card_labels_of(frame).collect()}
    assert labels[1] == "80.2"
    pages = {r["view"]: (r["matches"], r["pages"]) for r in serving.result_page_count_of(
        frame, upcoming={"as_of": as_of}).collect()}
    assert pages == {"popular": (6, 1), "upcoming": (1, 1)}

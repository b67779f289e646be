"""Searches, page lists, widened types and landing folders on rows built here."""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import plan_text, rows_of
from ludex.plans import load_overlap, refresh, text_search, widening
from ludex.plans.tables import TableStore
from ludex.session import run_folder
from ludex.sources import Catalog
from ludex.streaming import live_scores
from ludex.streaming.jobs import run_available

TITLES = ["Star Wars: Old  Republic", "STAR WARS II", "star-wars", "Ōkami", "ab", "a", " ", "Abc abc",
          "Σοφός ΣΟΦΟΣΑ", "xabcdx 12", "x" * 400, None, "ends in war", "new\tline"]


@pytest.fixture
def store(spark):
    folder = run_folder(spark, "test-store")
    return TableStore(spark, folder, "ludex_test_" + os.path.basename(folder))


@pytest.fixture(scope="module")
def titles(spark):
    games = spark.createDataFrame([(i % 9, t) for i, t in enumerate(TITLES)] * 2, "id BIGINT, name STRING")
    titles = text_search.numbered_titles(games).persist()
    return titles, text_search.title_postings(titles).persist()


def _pieces(text: str) -> set[str]:
    padded = f" {' '.join(text.lower().split())} "
    return {padded[i:i + 3] for i in range(len(padded) - 2)} if padded.strip() else set()


@pytest.mark.parametrize("term", ["star  wras", "okami", "AB", "", "abc", "σοφοσα"])
def test_titles_rank_by_shared_pieces(titles, term):
    own, scored = _pieces(term), set()
    for i, title in enumerate(TITLES):
        theirs = _pieces((title or "").replace("Σ", "σ"))
        if own & theirs:
            scored.add((-len(own & theirs) / len(own | theirs), i % 9, title))
    expected = [(r + 1, i, t, -s) for r, (s, i, t) in enumerate(sorted(scored)[:4])]
    assert [tuple(r) for r in text_search.similar_titles(*titles, term, 4).collect()] == expected


@pytest.mark.parametrize("pattern", [
    "star wars", "wars? ii", "star.?wars", "(star|ab)c?", "ab+c", "(abc ){1,2}abc", "[a-c]{3}dx", r"\d+$",
    "^ab", "x{300}", "old  rep", "new\tline", "a(bcd)?", "", "in war$", r"repu\w{3}c", "Abc"])
def test_pattern_search_finds_what_a_full_scan_finds(titles, pattern):
    expected = {(i % 9, t) for i, t in enumerate(TITLES)
                if t is not None and re.search(pattern.lower(), t.lower())}
    assert set(map(tuple, text_search.matching_titles(*titles, pattern).collect())) == expected


def test_a_title_search_reads_only_its_own_pieces(spark, sf001):
    text_search.forgiving_title_search(spark, sf001)
    _, postings = text_search.title_index(spark, sf001)
    assert "PushedFilters: [In(piece" in plan_text(postings.where(F.col("piece").isin("abc", "bcd")))


def test_types_widen_by_a_single_value(spark, store):
    """The records are made up; each field mixes kinds in its own way."""
    records = [{"id": 1, "whole": 5, "half": 80, "mixed": 1, "list": [1], "gone": None, "Name": "x"},
               {"id": 2, "whole": -7, "half": 0.5, "mixed": "one", "list": None, "big": 2 ** 64},
               {"id": 3, "yes": True, "exact": 80.0, "mixed": {"a": [1, "b"]}, "name": "y"}]
    pages = spark.createDataFrame(
        [(1, "games", 0, 1, 200, json.dumps(records)), (2, "games", 500, 1, 500, '{"error": 1.5}')],
        "request_id BIGINT, resource STRING, request_offset BIGINT, fetched_at BIGINT, "
        "http_status INT, body STRING")
    games = spark.createDataFrame(
        [(9, "old", 1.5, 3, "1.0")], "id BIGINT, name STRING, whole DOUBLE, yes BIGINT, _dlt_load_id STRING")
    cat = Catalog(spark, tables={"games": games, "api_responses": pages})
    types = {r["field"]: tuple(r)[2:] for r in widening.widened_types(cat, ["games"]).collect()}
    assert types == {
        "id": ("BIGINT", "BIGINT", "BIGINT"), "whole": ("BIGINT", "DOUBLE", "DOUBLE"),
        "half": ("DOUBLE", None, "DOUBLE"), "mixed": ("STRING", None, "STRING"),
        "list": ("STRING", None, "STRING"), "Name": ("STRING", None, "STRING"),
        "name": ("STRING", "STRING", "STRING"), "big": ("DOUBLE", None, "DOUBLE"),
        "yes": ("BOOLEAN", "BIGINT", "STRING"), "exact": ("DOUBLE", None, "DOUBLE")}
    body = spark.createDataFrame([(json.dumps(r),) for r in records], "record STRING")
    stored = store.overwrite("games_widened", widening.with_fetched_records(
        games, body, {f: t[2] for f, t in types.items()}, "2.0"))
    rows = {r["id"]: r.asDict() for r in stored.collect()}
    assert len(rows) == 4 and rows[9]["yes"] == "3" and rows[9]["whole"] == 1.5
    assert rows[1]["half"] == 80.0 and rows[2]["mixed"] == "one" and rows[1]["mixed"] == "1"
    assert json.loads(rows[3]["mixed"]) == {"a": [1, "b"]} and rows[3]["yes"] == "true"
    assert rows[1]["list"] == "[1]" and {rows[3]["name"], rows[9]["name"]} == {"y", "old"}


def test_landing_folder_reads_the_newest_finished_load(spark, store):
    landing = run_folder(spark, "test-landing")

    def land(table, load_id, rows, finished=True, schema="id BIGINT, cover STRING"):
        (spark.createDataFrame(rows, schema).write
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", str(finished).lower())
         .parquet(f"{landing}/{table}/{load_id}"))

    land("games", "9.5", [(1, None)])
    land("games", "10.25", [(1, '{"image_id": "x"}'), (1, None)])
    land("games", "11", [(1, None)] * 3, finished=False)
    land("genres", "7", [(1, None)], finished=False)
    land("platforms", "7", [])
    store.overwrite("genres", spark.range(4))
    report = {r["table_name"]: tuple(r)[1:] for r in refresh.load_from_folder(store, landing).collect()}
    assert len(report) == 8 and report["game_types"] == (None, 0, 0)
    assert report["games"] == ("10.25", 2, 1) and report["genres"] == (None, 0, 1)
    assert report["platforms"] == ("7", 0, 0) and store.read("genres").count() == 4
    assert store.read("games").where("cover.image_id = 'x'").count() == 1
    land("games", "12", [(5, None, 8)], schema="id BIGINT, cover STRING, extra BIGINT")
    refresh.load_from_folder(store, landing)
    assert [tuple(r) for r in store.read("games").select("id", "extra").collect()] == [(5, 8)]


def test_only_new_loads_are_read_for_overlaps(spark, store):
    def table(*loads):
        rows = [(i, load) for load, ids in loads for i in ids] * 2
        return Catalog(spark, tables={"genres": spark.createDataFrame(rows, "id BIGINT, _dlt_load_id STRING")})
    first, second = ("9.5", range(0, 60_000)), ("10.25", range(20_000, 90_000))
    load_overlap.load_sketches(store, table(first), ("genres",))
    # The first load's rows are gone by now; its sketch is enough.
    sketches = load_overlap.load_sketches(store, table(second), ("genres",))
    [row] = load_overlap.load_overlap(sketches).collect()
    assert (row["older_load"], row["newer_load"]) == ("9.5", "10.25")
    for got, exact in ((row["kept_ids"], 40_000), (row["new_ids"], 30_000), (row["lost_ids"], 20_000)):
        assert abs(got - exact) <= 0.05 * 90_000


def test_live_scores_follow_the_newest_load_through_restarts(spark):
    folder, work = run_folder(spark, "test-stream"), run_folder(spark, "test-scores")
    schema = ("game_id BIGINT, external_popularity_source BIGINT, popularity_type BIGINT, value DOUBLE, "
              "_dlt_load_id STRING")
    seen = []
    for rows in ([(1, 121, 1, 5.0, "9.5"), (2, 1, 10, 1.0, "9.5"), (None, 121, 2, 3.0, "9.5")],
                 [(1, 121, 1, 4.0, "9.5"), (2, 1, 10, 7.0, "9.5"), (3, 5, 1, 7.0, "9.5")],
                 [(2, 121, 1, 2.0, "10.5")],
                 [(1, 121, 1, 99.0, "9.5"), (2, 1, 5, 6.0, "10.50"), (4, 1, 99, 1.0, "10.5")],
                 [(7, 14, 1, 1.0, "11")]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        run_available(live_scores.start_live_scores(spark, folder, work, max_files_per_trigger=1))
        seen.append({r["game_id"]: {k: v for k, v in r.asDict().items() if k != "game_id" and v is not None}
                     for r in live_scores.live_scores(spark, work).collect()})
    wished, visits = "store_most_wishlisted_upcoming_score", "site_visits_score"
    old = {1: {visits: 5.0}, None: {"site_playing_score": 3.0}}
    assert seen == [{**old, 2: {wished: 1.0}}, {**old, 2: {wished: 7.0}}, {2: {visits: 2.0}},
                    {2: {visits: 2.0, "store_24h_peak_players_score": 6.0}, 4: {}}, {}]

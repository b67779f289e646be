"""Properties of the screens and models: paging, options, cache, settings."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ludex.operators import sort_order
from ludex.plans import models, serving
from ludex.sources import Catalog


def _root(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_pages_concatenate_to_the_sorted_result(spark):
    frame = serving.serving_frame(spark, _root())
    kept = frame.where(serving.popular_filter(search="a", rating_range=(20, 90)))
    order = sort_order(kept, "rating", False, serving.POPULAR_SORTS)
    full = [tuple(r) for r in kept.orderBy(*order).collect()]
    pages = []
    page = 1
    while True:
        rows = [tuple(r) for r in serving.popular_games_of(
            frame, search="a", rating_range=(20, 90), sort_by="rating", direction="asc",
            page=page).collect()]
        if not rows:
            break
        pages += rows
        page += 1
    assert pages == full
    assert page - 1 == max(1, -(-len(full) // 20))


def test_unknown_options_are_rejected(spark):
    frame = serving.serving_frame(spark, _root())
    with pytest.raises(ValueError):
        serving.popular_games_of(frame, sort_by="name")
    with pytest.raises(ValueError):
        serving.popular_games_of(frame, direction="sideways")
    with pytest.raises(ValueError):
        serving.upcoming_releases_of(frame, page=0)
    with pytest.raises(ValueError):
        serving.store_popularity_ranking_of(frame, score="rating")


def test_search_regex_and_literal(spark):
    frame = spark.createDataFrame(
        [(1, "Star Quest"), (2, "star.fall"), (3, None), (4, "(Paren) Game")],
        "id BIGINT, name STRING")
    regex = {r["id"] for r in frame.where(serving.regex_title_match("name", "STAR.")).collect()}
    literal = {r["id"] for r in serving.search_titles_literal_of(frame, "STAR.").collect()}
    assert regex == {1, 2} and literal == {2}
    assert {r["id"] for r in serving.search_titles_literal_of(frame, "(p").collect()} == {4}
    assert {r["id"] for r in serving.search_titles_literal_of(frame, "").collect()} == {1, 2, 4}


def test_cache_reuses_until_ttl_or_refresh(spark):
    now = [0.0]
    cache = serving.ServingCache(ttl=100, clock=lambda: now[0])
    first = cache.get(spark, _root())
    now[0] = 50
    assert cache.get(spark, _root()) is first
    now[0] = 150
    second = cache.get(spark, _root())
    assert second is not first
    cache.invalidate(_root())
    assert cache.get(spark, _root()) is not second
    cache.invalidate()


def test_results_do_not_depend_on_time_zone_or_partitions(spark):
    cat_rows = _rows(models.games_dashboard_of(Catalog(spark, _root("odd"))))
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = _rows(models.games_dashboard_of(Catalog(spark, _root("odd"))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert other == cat_rows


def test_screen_plan_is_a_distributed_top_k(spark):
    from compare import plan_text
    plan = plan_text(serving.popular_games(spark, _root(), page=3))
    assert "TakeOrderedAndProject" in plan
    assert "offset=40" in plan


def test_refreshing_from_the_same_load_changes_nothing(spark):
    from ludex.plans import refresh
    first = _rows(refresh.load_source_tables(spark, _root("sf0.001")))
    second = _rows(refresh.load_source_tables(spark, _root("sf0.001")))
    assert first == second
    assert len(first) > 0


def test_upcoming_default_bound_is_the_greatest_upcoming_hypes(spark):
    frame = serving.serving_frame(spark, _root())
    top = serving.catalog_summary_of(frame).first()["max_upcoming_hypes"]
    a = serving.upcoming_releases_of(frame, hypes_range=(0, top), page=2)
    b = serving.upcoming_releases_of(frame, page=2)
    assert _rows(a) == _rows(b)
    assert frame.where(F.col("hypes") > top).where(
        F.col("first_release_date") > F.lit(serving.DEFAULT_AS_OF)).count() == 0


def test_export_by_year_round_trip(spark):
    from ludex.plans import refresh
    from ludex.plans.tables import store_for
    root = _root("odd")
    got = refresh.export_dashboard_by_year(spark, root)
    dash = models.stored_dashboard(spark, root)
    expected = dash.select("id", "name", "first_release_date",
                           F.year("first_release_date").alias("release_year"))
    assert _rows(got) == _rows(expected)
    # Filtering on the year prunes partitions at the scan.
    from compare import plan_text
    plan = plan_text(store_for(spark, root).read("games_dashboard_by_year")
                     .where(F.col("release_year") == 2020))
    assert "PartitionFilters: [isnotnull(release_year" in plan
    # A second export replaces the first for every reader.
    again = refresh.export_dashboard_by_year(spark, root)
    assert _rows(again) == _rows(expected)

"""Catalog queries against their reference SQL, on the scaled and odd tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, plan_text
from conftest import duck_views
from ludex.plans import summaries
from ludex.sources import Catalog

SUMMARY_QUERIES = [
    "genre_summary", "platform_summary", "genre_platform_cube", "release_year_summary",
    "upcoming_release_calendar", "top_rated_per_genre", "rating_percentile_in_year",
    "monthly_new_games_cumulative", "genre_cooccurrence", "rating_histogram",
]
CASES = [(name, getattr(module, f"{name}_of"), getattr(module, f"{name.upper()}_SQL"))
         for module, names in [(summaries, SUMMARY_QUERIES)]
         for name in names]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, build, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(build(Catalog(spark, root)), duck_views(root).execute(sql).df())


def test_tables_stored_by_game_are_joined_without_a_shuffle(spark, sf001):
    from ludex.plans.bucketed import game_scores
    assert "Exchange" not in plan_text(game_scores(spark, sf001))

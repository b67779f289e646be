"""Estimates against exact counts and ranks, within their stated error."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from ludex.plans import approx, summaries
from ludex.sources import Catalog


def test_distinct_per_platform_within_error(spark):
    for folder in ("sf0.01", "odd"):
        cat = Catalog(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
        exact = {r["platform_id"]: r["n"] for r in approx.platform_pairs(cat)
                 .groupBy("platform_id").agg(F.count_distinct("id").alias("n")).collect()}
        got = {r["platform_id"]: r["approx_games"]
               for r in approx.approx_distinct_games_per_platform_of(cat).collect()}
        assert set(got) == set(exact)
        for p, n in exact.items():
            if n < 100:
                assert got[p] == n
            else:
                assert abs(got[p] - n) <= 0.06 * n


def test_distinct_estimate_of_large_group(spark):
    # 50,000 made-up games on one platform, each row repeated twice.
    rows = spark.range(50_000).select(
        F.col("id"), F.lit("[6]").alias("platforms"), F.lit("1.0").alias("_dlt_load_id"))
    cat = Catalog(spark, tables={"games": rows.unionByName(rows)})
    got = approx.approx_distinct_games_per_platform_of(cat).collect()[0]["approx_games"]
    assert abs(got - 50_000) <= 0.06 * 50_000


def test_rating_quantiles_within_rank_error(spark):
    cat = Catalog(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    games = summaries.current_games(cat)
    rated = (summaries.genre_members(cat, games)
             .join(games.select(F.col("id").alias("game_id"), "rating"), "game_id")
             .where(F.col("rating").isNotNull()))
    by_genre = {}
    for r in rated.collect():
        by_genre.setdefault(r["genre_id"], []).append(r["rating"])
    got = {r["genre_id"]: r for r in approx.approx_rating_quantiles_of(cat).collect()}
    assert set(got) == set(by_genre)
    for g, values in by_genre.items():
        values.sort()
        n = len(values)
        assert got[g]["rated_games"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got[g][col]]
            assert positions and min(abs(p - target) for p in positions) <= slack

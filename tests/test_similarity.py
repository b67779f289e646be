"""Similar games against a brute-force comparison of every pair."""

from __future__ import annotations

import os

from ludex.plans import similarity
from ludex.sources import Catalog


def brute_force(sets: dict, k: int) -> dict:
    out = {}
    for a, sa in sets.items():
        scored = []
        for b, sb in sets.items():
            if a == b:
                continue
            inter = len(sa & sb)
            if inter:
                scored.append((-inter / len(sa | sb), b))
        scored.sort()
        out[a] = [(b, -s) for s, b in scored[:k]]
    return out


def test_similar_games_match_brute_force(spark):
    for folder in ("sf0.01", "odd"):
        cat = Catalog(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
        sets = {}
        for r in similarity.feature_tokens(cat).collect():
            sets.setdefault(r["game_id"], set()).add(r["token"])
        expected = brute_force(sets, 5)
        got = {}
        for r in similarity.similar_games_of(cat, 5).orderBy("game_id", "rank").collect():
            got.setdefault(r["game_id"], []).append((r["similar_id"], r["similarity"]))
        expected = {a: v for a, v in expected.items() if v}
        assert set(got) == set(expected)
        for a, v in expected.items():
            assert [b for b, _ in got[a]] == [b for b, _ in v], a
            assert all(abs(x - y) < 1e-12 for (_, x), (_, y) in zip(got[a], v))


def test_hot_feature_small_sets(spark):
    # Made-up feature sets: most games carry only the common platform, so
    # their best matches are the other games with exactly that one platform.
    rows = [(i, "p6") for i in range(1, 40)] + [(i, "g1") for i in range(30, 45)]
    tokens = spark.createDataFrame(rows, "game_id BIGINT, token STRING")
    cat = Catalog(spark, tables={})
    sets = {}
    for g, t in rows:
        sets.setdefault(g, set()).add(t)
    expected = brute_force(sets, 3)
    import ludex.plans.similarity as sim
    original = sim.feature_tokens
    sim.feature_tokens = lambda _cat: tokens
    try:
        got = {}
        for r in sim.similar_games_of(cat, 3).orderBy("game_id", "rank").collect():
            got.setdefault(r["game_id"], []).append(r["similar_id"])
    finally:
        sim.feature_tokens = original
    assert got == {a: [b for b, _ in v] for a, v in expected.items()}

"""Parent chains against a plain-Python walk."""

from __future__ import annotations

import os

from ludex.plans import family
from ludex.sources import Catalog


def walk(parents: dict) -> dict:
    out = {}
    for start in parents:
        seen, node, depth = {start}, start, 0
        while parents.get(node) is not None:
            node = parents[node]
            depth += 1
            if node in seen:
                out[start] = (None, None, True)
                break
            seen.add(node)
        else:
            out[start] = (node, depth, False)
    return out


def test_resolve_roots_small(spark):
    # Made-up parent links: a chain, a loop, a game leading into the loop and
    # a self-loop.
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 6, 6: 5, 7: 5, 8: 8, 9: None}
    edges = spark.createDataFrame(list(parents.items()), "id BIGINT, parent BIGINT")
    got = {r["id"]: (r["root_id"], r["depth"], r["in_cycle"])
           for r in family.resolve_roots(edges).collect()}
    assert got == walk(parents)


def test_parent_game_root_matches_walk(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    cat = Catalog(spark, root)
    edges = {r["id"]: r["parent"] for r in family.parent_edges(cat).collect()}
    expected = walk(edges)
    got = {r["id"]: r for r in family.parent_game_root_of(cat).collect()}
    assert {k: (r["root_id"], r["depth"], r["in_cycle"]) for k, r in got.items()} == expected
    below = {}
    for k, (rt, _, cyc) in expected.items():
        if not cyc and rt != k:
            below[rt] = below.get(rt, 0) + 1
    assert {k: r["descendants"] for k, r in got.items() if r["descendants"]} == below
    sizes = {r["root_id"]: (r["family_size"], sum(r["by_type"].values()))
             for r in family.game_family_sizes_of(cat).collect()}
    assert sizes == {k: (v, v) for k, v in below.items()}

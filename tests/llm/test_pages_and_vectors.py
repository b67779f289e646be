"""URL verdicts, vector search and components on small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ludex.llm import components, host_reputation, inner_products


def test_rules_decide_and_hosts_follow_their_record(spark):
    rules = [("allow", "good.net", "/a"), ("block", "bad.net", "/a"), ("allow", "bad.net", "/a/ok")]
    urls = ["http://W.good.net/b?x=/a", "http://bad.net/b", "http://bad.net/a/ok#x", "http://bad.net/a",
            "http://xbad.net/a", "http://new.bad.net/b", None, "no host"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("w.good.net", 1)] * 60 + [("bad.net", 0)] * 60
                                     + [("old.bad.net", 0)] * 60 + [("other.net", None)],
                                     "host string, good int")
    got = [(r.host, r.path, r.rule, r.verdict) for r in host_reputation.judge_urls(
        pages, outcomes, rules).orderBy("page_id").collect()]
    assert got == [("w.good.net", "/b", None, "allow"), ("bad.net", "/b", None, "block"),
                   ("bad.net", "/a/ok", "bad.net/a/ok", "allow"), ("bad.net", "/a", "bad.net/a", "block"),
                   ("xbad.net", "/a", None, "allow"), ("new.bad.net", "/b", None, "block"),
                   ("", "", None, "allow"), ("", "", None, "allow")]
    assert host_reputation.judge_urls(pages.limit(0), outcomes.limit(0), rules).count() == 0


def test_sites_below_a_shared_suffix_are_judged_apart(spark):
    outcomes = spark.createDataFrame(
        [(f"w{i % 3}.{name}.co.uk", int(name == "good")) for name in ("good", "bad", "worse")
         for i in range(60)] + [("new.good.co.uk", None), ("new.bad.co.uk", None)],
        "host string, good int")
    share = {r.host: r.share for r in host_reputation.host_reputations(outcomes).collect()}
    assert share["new.good.co.uk"] > 0.8 and share["new.bad.co.uk"] < 0.2


def test_outcomes_follow_the_text_of_pages(spark):
    prose = "<p>some words of a page</p>" * 20
    pages = spark.createDataFrame(
        [("http://a.b/", prose), ("http://a.b/1", "<script>" + prose + "</script><p>few</p>"),
         ("http://c.d", prose.replace("words", "###%%%")), ("http://c.d", None), (None, "")],
        "url string, html string")
    got = [tuple(r) for r in host_reputation.page_outcomes(pages).collect()]
    assert got == [("a.b", 1), ("a.b", 0), ("c.d", 0), ("c.d", None), ("", 0)]


def test_top_products_match_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(300, 6)) * random.choice([0.1, 1, 5], size=(300, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(50, rows[50][1]), (900, None), (901, [1.0, None]), (902, [float("nan")]), (950, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in inner_products.top_products(
        table, F.col("vec_id") % 50 == 0).collect())
    valid = [(i, np.floor(256 * np.array(v))) for i, v in rows if v and len(v) == 6]
    expected = []
    for place, (i, query) in enumerate(valid):
        if i % 50 == 0:
            others = sorted((-int(query @ v), j) for k, (j, v) in enumerate(valid) if k != place)
            expected += [(i, n + 1, j, -s) for n, (s, j) in enumerate(others[:5])]
    assert got == sorted(expected)
    assert inner_products.top_products(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_huge_components_give_the_greatest_scores(spark):
    table = spark.createDataFrame([(0, [1e30, 1.0]), (1, [1e30, 0.0]), (2, [-1e30, 0.0]), (3, [0.0, 2.0])],
                                  "vec_id long, embedding array<double>")
    got = inner_products.top_products(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 2 ** 63 - 1), (3, 256 * 512), (2, -2 ** 63)]


def test_narrow_ranges_never_lose_a_winner():
    random = np.random.default_rng(5)
    bucket = random.normal(size=(2000, 3))
    lengths = np.sqrt((bucket ** 2).sum(axis=1))
    for query in random.normal(size=(50, 3)):
        scores = bucket @ query
        for to_beat in np.quantile(scores, [0.5, 0.99, 0.999]):
            kept = inner_products.may_reach(query, to_beat, bucket, lengths)
            assert set(np.flatnonzero(scores >= to_beat)) <= set(kept)


def test_chains_and_stars_become_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201)]
    frame = spark.createDataFrame([*edges, *edges], "a long, b long")
    got = {r.node: r.root for r in components.connected_components(frame).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{k: 100 for k in range(100, 130)}, 200: 200, 201: 200}
    assert components.connected_components(frame.limit(0)).count() == 0

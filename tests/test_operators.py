"""Operators against plain-Python brute force on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ludex.operators import pivot_max, representative_rows
from ludex.operators.ranking import lower_counts, top_n_per_group, with_ranks

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.integers(0, 3))
values = st.one_of(st.none(), st.sampled_from([0.5, 1.0, 1.0, 2.25, -3.0, 7.5]))


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(1, 5), values), max_size=40))
def test_pivot_max(spark, rows):
    df = spark.createDataFrame(rows, "k BIGINT, code BIGINT, v DOUBLE")
    got = {r["k"]: (r["a"], r["b"]) for r in
           pivot_max(df, "k", "code", "v", [(1, "a"), (2, "b")]).collect()}
    expected = {}
    for k, code, v in rows:
        a, b = expected.get(k, (None, None))
        if code == 1 and v is not None:
            a = v if a is None else max(a, v)
        if code == 2 and v is not None:
            b = v if b is None else max(b, v)
        expected[k] = (a, b)
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5), st.integers(0, 3)),
                max_size=40))
def test_representative_rows(spark, rows):
    df = spark.createDataFrame(rows, "k BIGINT, upd BIGINT, other BIGINT")
    got = {r["k"]: (r["upd"], r["other"])
           for r in representative_rows(df, "k", ["upd"]).collect()}
    expected = {}
    for k, upd, other in rows:
        expected[k] = max(expected.get(k, (upd, other)), (upd, other))
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), values), max_size=50))
def test_ranks(spark, rows):
    df = spark.createDataFrame(rows, "g BIGINT, v DOUBLE")
    got = {(r["g"], r["value"]): (r["lower_rows"], r["lower_values"], r["group_rows"])
           for r in lower_counts(df, ["g"], "v", buckets=4).collect()}
    expected = {}
    for g, v in rows:
        if v is None:
            continue
        group = [x for gg, x in rows if gg == g and x is not None]
        expected[(g, v)] = (sum(x < v for x in group), len({x for x in group if x < v}),
                            len(group))
    assert got == expected
    ranked = with_ranks(df, ["g"], "v", descending=True).collect()
    for r in ranked:
        group = [x for gg, x in rows if gg == r["g"] and x is not None]
        assert r["rank"] == 1 + sum(x > r["v"] for x in group)
        assert r["dense_rank"] == 1 + len({x for x in group if x > r["v"]})


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 100)), max_size=60,
                unique_by=lambda t: t[1]), st.integers(1, 4))
def test_top_n_per_group(spark, rows, n):
    df = spark.createDataFrame(rows, "g BIGINT, id BIGINT")
    got = {}
    for r in top_n_per_group(df, ["g"], [F.col("id").asc()], n, salts=3).collect():
        got.setdefault(r["g"], []).append((r["row_number"], r["id"]))
    expected = {}
    for g in {g for g, _ in rows}:
        ids = sorted(i for gg, i in rows if gg == g)[:n]
        expected[g] = list(enumerate(ids, start=1))
    assert {g: sorted(v) for g, v in got.items()} == expected

"""Resampling, mixing and conversation repair on made-up rows, against plain re-computations."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest

from ludex.llm import conversation_repair, importance_resampling, phrase_buckets, radix_sort, source_mixing

DOCS = "doc_id long, text string, source string, place string, copies int, score double"


def _texts(seed: int, n: int) -> list[str | None]:
    pick = random.Random(seed)
    words = ["the", "Quest", "règle", "x1", "--", "你好", "a" * 70, "of", "map"]
    return [None, "", " \n ", "z" * 200] + [
        " ".join(pick.choices(words, k=pick.choice([1, 5, 30, 90]))) for _ in range(n)]


def _rows(seed: int, n: int) -> list[tuple]:
    """Documents with nulls, blanks, repeated ids and clashing column names."""
    rows = [(i, t, f"s{i % 4}", "p", 7, None) for i, t in enumerate(_texts(seed, n))]
    return [*rows, rows[9], (None, "no id " * 30, None, None, None, None),
            (3, "same id again " * 20, None, None, None, None)]


def _runs(text: str | None) -> tuple[int, list[int]]:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10_000
                        for k in (1, 2, 3) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("chunk", [50, 1 << 20])
def test_phrase_buckets_match_checksums_of_joined_words(monkeypatch, chunk):
    monkeypatch.setattr(phrase_buckets, "CHUNK_BYTES", chunk)
    texts = _texts(1, 300)
    got = [(int(n), sorted(part.buckets[part.texts == i].tolist()))
           for part in phrase_buckets.phrase_buckets(pa.array(texts), 3, 10_000)
           for i, n in enumerate(part.words)]
    assert got == [(n, sorted(b)) for n, b in map(_runs, texts)]


def test_places_follow_the_sorted_keys(spark, monkeypatch):
    monkeypatch.setattr(radix_sort, "BLOCK_ROWS", 64)
    pick = random.Random(3)
    rows = [(pick.choice([None, -5, 7, 7, 7, 10 ** 6, pick.randint(-9000, 9000)]), pick.randint(0, 10 ** 12))
            for _ in range(700)]
    placed = radix_sort.with_places(
        spark.createDataFrame(rows, "a long, b long").repartition(5), "a", "b").collect()
    placed.sort(key=lambda r: r["place"])
    assert [r["place"] for r in placed] == list(range(700))
    assert [(r["a"], r["b"]) for r in placed] == sorted(
        rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    none = radix_sort.with_places(spark.createDataFrame([], "a long, b long"), "a", "b")
    assert none.columns == ["a", "b", "place"] and none.count() == 0


def test_importance_ranks_match_a_direct_computation(spark):
    rows, target = _rows(4, 200), [("règle of map map",), (None,), ("Quest x1 of the map",)]
    s = collections.Counter(b for r in rows for b in _runs(r[1])[1])
    t = collections.Counter(b for r in target for b in _runs(r[0])[1])
    s_all, t_all = s.total() + 10_000, t.total() + 10_000
    scored = []
    for doc_id, text, *_ in rows:
        n, runs = _runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all)))
                     for b in runs)
        name = f"42:{'' if doc_id is None else doc_id}"
        h = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        scored.append((doc_id, len(runs), weight, weight + noise, n))
    best = sorted((r for r in scored if r[4] >= 20),
                  key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = best[:len(best) * 30 // 100]
    expected = collections.Counter((*r[:4], i + 1) for i, r in enumerate(drawn))
    expected += collections.Counter((*r[:4], None) for r in best[len(drawn):])
    expected += collections.Counter((*r[:4], None) for r in scored if r[4] < 20)
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    texts = spark.createDataFrame(target, "text string")
    got = importance_resampling.importance_ranks(docs, texts, percent=30)
    assert collections.Counter(tuple(r) for r in got.collect()) == expected
    kept = importance_resampling.resampled(docs, texts, percent=30)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in drawn if r[0] is not None}
    assert importance_resampling.importance_ranks(docs.limit(0), texts).count() == 0
    assert importance_resampling.importance_ranks(docs, texts.limit(0)).count() == len(rows)


@pytest.mark.parametrize("equal", [True, False])
def test_settling_keeps_the_total_and_every_expectation(equal):
    pick = np.random.Generator(np.random.PCG64(5))
    sizes = np.sort(pick.integers(1, 500, 40).astype(float))[::-1]
    parts = np.full(40, 0.3) if equal else pick.random(40)
    rounds = np.array([
        source_mixing.settle_equal(sizes, 0.3, pick.random(40)) if equal
        else source_mixing.settle_pairs(sizes, parts, pick.random(40)) for _ in range(6000)])
    assert np.allclose(rounds @ sizes, parts @ sizes)
    assert ((rounds > 0) & (rounds < 1)).sum(axis=1).max() <= 1
    assert np.abs(rounds.mean(axis=0) - parts).max() < 0.03


def test_each_source_meets_its_target(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "GROUP_ROWS", 20)
    monkeypatch.setattr(source_mixing, "FAN_IN", 3)
    rows = _rows(6, 1500)
    docs = spark.createDataFrame(rows, DOCS)
    taken = source_mixing.copies_to_take(docs.repartition(5)).collect()
    assert len(taken) == len(rows)
    again = source_mixing.copies_to_take(docs.repartition(2)).collect()
    assert collections.Counter(map(tuple, taken)) == collections.Counter(map(tuple, again))
    size = collections.Counter()
    for r in rows:
        size[r[2]] += len((r[1] or "").split())
    names = sorted(size, key=lambda s: (s is None, s or ""))
    weight = dict(zip(names, [5, 2, 1, 5, 2]))
    target, left, open_ = {}, 1.5 * size.total(), set(names)
    while any(left * weight[s] / sum(weight[o] for o in open_) > 2 * size[s] for s in open_):
        full = {s for s in open_ if left * weight[s] / sum(weight[o] for o in open_) > 2 * size[s]}
        target |= {s: 2 * size[s] for s in full}
        left, open_ = left - sum(2 * size[s] for s in full), open_ - full
    target |= {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
    words = collections.Counter()
    for r in taken:
        assert r["source_size"] == size[r["source"]] and 0 <= r["copies"] <= 2
        assert math.isclose(r["target"], target[r["source"]])
        words[r["source"]] += r["copies"] * r["size"]
    assert all(abs(words[s] - target[s]) <= 90 for s in names)
    mixed = source_mixing.mixed(docs.where("doc_id > 20"))
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert source_mixing.copies_to_take(docs.limit(0)).count() == 0
    assert source_mixing.copies_to_take(docs.where("text IS NULL")).first()["copies"] == 0


def _cheapest(turns: list[tuple[int, int]]) -> tuple[int, str]:
    """The least (cost, letters) of all edit sequences with at most two inserts in a row."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i: int, last: str, inserts: int) -> tuple[float, str]:
        options = []
        if inserts < 2:
            options += [(3, "I", i, r, inserts + 1) for r in "ua"]
        if i < len(turns):
            role, fault = turns[i]
            options.append((4, "D", i + 1, last, 0))
            if fault < conversation_repair.BLANK:
                options += [(3 + 3 * fault, "R", i + 1, r, 0) for r in "ua"]
                options += [(3 * fault, "K", i + 1, "?sua"[role], 0)]
        found = [(0 if i == len(turns) and last in ("", "a") else math.inf, "")]
        for cost, letter, j, role, n in options:
            if letter == "D" or role in follow[last]:
                rest = best(j, role, n)
                found.append((cost + rest[0], letter + rest[1]))
        return min(found)
    return best(0, "", 0)


def test_edits_are_the_cheapest_and_first():
    pick = random.Random(8)
    for _ in range(400):
        turns = [(pick.choice([0, 1, 2, 2, 3, 3]), pick.choice([0, 0, 0, 1, 2, 3]))
                 for _ in range(pick.randint(0, 7))]
        assert conversation_repair.cheapest_edits(turns) == _cheapest(turns), turns


def test_conversations_come_out_well_formed(spark):
    """The turns are made up, some deliberately broken."""
    turns = [(1, 1, "system", "Be kind."), (1, 2, "user", "Hello."), (1, 4, "assistant", "Hi!"),
             (2, 1, "user", "One."), (2, 1, "user", "One."), (2, 2, "assistant", "cut o"),
             (3, None, None, None), (4, None, "user", "First?"), (4, 1, "tool", "Second."),
             (None, 5, "assistant", "Nobody's.")]
    frame = spark.createDataFrame([(*t, "x") for t in turns],
                                  "conv_id long, turn long, role string, text string, fault string")
    got = {r["conv_id"]: r.asDict() for r in conversation_repair.repair_report(frame).collect()}

    def sha(*lines: str) -> str:
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    def row(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, digest):
        return dict(conv_id=conv_id, gaps=gaps, blank=blank, duplicate=duplicate,
                    truncated=truncated, illegal=illegal, cost=cost, audit=audit,
                    repaired_sha256=digest)
    assert got == {
        1: row(1, 1, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hello.", "assistant:Hi!")),
        2: row(2, 0, 0, 1, 1, 1, 7, "KDK", sha("user:One.", "assistant:cut o")),
        3: row(3, 0, 1, 0, 0, 0, 4, "D", sha()),
        4: row(4, 0, 0, 0, 0, 1, 3, "KR", sha("user:First?", "assistant:Second.")),
        None: row(None, 0, 0, 0, 0, 0, 3, "IK", sha("user:", "assistant:Nobody's.")),
    }
    assert conversation_repair.repair_report(frame.limit(0)).count() == 0


def test_long_conversations_need_few_checkpoints(spark):
    turns = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(5001)]
    got = conversation_repair.repair_report(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    assert got["cost"] == 3 and got["audit"] == "I" + "K" * 5001

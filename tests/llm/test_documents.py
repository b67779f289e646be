"""Document operators on small made-up rows, against plain re-computations."""

from __future__ import annotations

import base64
import collections
import os
import random
import re
import uuid

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from ludex.llm import (
    byte_tokens, decontamination, licenses, near_duplicates, quality, repeated_passages,
    secrets_scan, token_files)
from ludex.llm.hashing import SpanHashes

SCHEMA = "doc_id long, text string, score string, own string"
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def _prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeioulnrst", k=pick.randint(2, 8))) for _ in range(words))


def _rows() -> list[tuple]:
    """Copies, near copies, shared passages, nulls, blanks and repeated rows."""
    base, shared = _prose(1, 200), _prose(2, 30)
    near = base.split()
    near[50] = "changed"
    texts = [base, base, " ".join(near), _prose(3, 120) + " " + shared, shared + " " + _prose(4, 90),
             "", None, "   \n", "One", "ONE", "é à ü " * 40, "for " * 300, _prose(5, 9000)]
    rows = [(i, text, "x", None) for i, text in enumerate(texts)]
    return [*rows, rows[3], (3, "another text under the same id", None, "y"), (None, base, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, none):
    def words(text):
        w = (text or "").encode().lower().split()
        return set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()

    rows = [(i, words(t)) for i, t, *_ in _rows()]
    root = list(range(len(rows)))
    for _ in rows:
        for i, (_, a) in enumerate(rows):
            for j, (_, b) in enumerate(rows):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    expected = collections.Counter()
    for k, (i, s) in enumerate(rows):
        group = min(d for (d, _), r in zip(rows, root) if r == root[k] and d is not None)
        expected[(i, len(s), group, i == group)] += 1
    got = near_duplicates.near_duplicates(docs, shingle_words=2).collect()
    assert collections.Counter(tuple(r) for r in got) == expected
    assert near_duplicates.near_duplicates(none).count() == 0


def _without_repeats(rows: list[tuple]) -> collections.Counter:
    """What stays of every (doc_id, text), by comparing all strings of 50 bytes."""
    expected = collections.Counter()
    first: dict[bytes, int] = {}
    rows = [(i, (t or "").encode()) for i, t in rows]
    for i, text in sorted((r for r in rows if r[0] is not None), reverse=True):
        first.update((text[k:k + 50], i) for k in range(len(text) - 49))
    for i, text in rows:
        covered = bytearray(len(text))
        for k in range(len(text) - 49):
            if i is not None and first[text[k:k + 50]] < i:
                covered[k:k + 50] = b"\1" * 50
        expected[(i, len(text), bytes(b for b, c in zip(text, covered) if not c))] += 1
    return expected


def test_repeated_bytes_match_a_direct_search(docs, none):
    got = repeated_passages.without_repeats(docs).collect()
    assert collections.Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == (
        _without_repeats([r[:2] for r in _rows()]))
    assert repeated_passages.without_repeats(none).count() == 0


def test_repeated_bytes_of_spliced_texts(spark):
    """Pieces of 20 to 120 characters, cut anywhere from a few sources."""
    pick = random.Random(11)
    sources = [_prose(20 + k, 60) for k in range(4)] + ["ab" * 150]
    rows = []
    for i in range(150):
        cuts = [(pick.choice(sources), pick.randrange(180), pick.randint(20, 120)) for _ in range(9)]
        rows.append((i, "".join(text[at:at + size] for text, at, size in cuts)))
    got = repeated_passages.without_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert collections.Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == (
        _without_repeats(rows))


def test_strings_with_half_a_hash_in_common_are_no_repeats(spark):
    """Both share their anchor and the upper 32 bits of their hash, nothing else."""
    texts = ["etzjezlfqnwtmhroolpyzgtojvaeqsxwtderosaoeuatmtppze",
             "dxzeivfbuwmbwbeellpyzgtojvaeqsxwtkeldgyuzbgndesrzw"]
    spans = [SpanHashes(text.encode()) for text in texts]
    assert len({int(s.windows(50)[0]) >> 32 for s in spans}) == 1
    assert len({int(repeated_passages.anchored_runs(s, 50)[0][0]) for s in spans}) == 1
    got = repeated_passages.without_repeats(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in got} == dict(enumerate(texts))


def test_byte_tokens_round_trip_in_small_chunks(docs, none):
    with open(RANKS, "rb") as file:
        plain: tiktoken.Encoding = byte_tokens._encoding(file.read())
    expected = collections.Counter((i, tuple(plain.encode_ordinary(t or "")), (t or "").encode())
                                   for i, t, *_ in _rows())
    for chunk, overlap in ((150, 30), (32_768, 512)):
        got = byte_tokens.decode(byte_tokens.encode(docs, RANKS, chunk, overlap), RANKS).collect()
        assert collections.Counter(
            (r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in got) == expected
    assert byte_tokens.encode(none, RANKS).count() == 0


def test_token_files_give_back_all_ids(spark, docs, none, tmp_path):
    encoder = Tokenizer.from_file(WORDS)
    rows = sorted(((i, t) for i, t, *_ in _rows()),
                  key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1]))
    token_files.write_token_files(docs, WORDS, str(tmp_path / "some"))
    got = token_files.read_token_files(spark, str(tmp_path / "some")).orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(got, rows, strict=True):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, list(row.ids)) == (doc_id, start, ids)
        start += len(ids)
    token_files.write_token_files(none, WORDS, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_slices_of_texts_encode_like_whole_arrays():
    with open(WORDS, encoding="utf-8") as file:
        words = token_files._Words(file.read())
    texts = pa.array(["Élan à la carte, s'il vous plaît.", None, "It's 3.14!", "ÀÉ."] * 3)
    whole = words.encode(texts, 1)
    part = words.encode(texts.slice(5, 6), 1)
    assert [x.tolist() for x in part] == [x.tolist() for x in whole[5:11]]


def test_wavelet_matrix_counts_and_finds():
    ids = np.random.default_rng(0).integers(0, 300, 3000).astype(np.uint16)
    matrix = token_files.WaveletMatrix.of(ids, 9)
    assert (matrix.ids() == ids).all()
    for place in (0, 511, 512, 2999):
        assert matrix[place] == ids[place]
        assert matrix.count(7, place) == (ids[:place] == 7).sum()
    assert [matrix.find(7, n) for n in range(3)] == np.flatnonzero(ids == 7)[:3].tolist()
    assert matrix.find(7, 3000) == -1


def test_benchmark_items_are_found_even_in_another_order(spark, docs, none):
    item = _prose(9, 40).split()
    texts = spark.createDataFrame([
        (1, _prose(10, 50) + " " + " ".join(item[20:] + ["between"] + item[:20]) + "."),
        (2, _prose(11, 80)), (3, " ".join(item[:8])), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(item).title()), (6, None), (7, "!?")],
                                  "item_id long, text string")
    found = decontamination.benchmark_matches(texts, items).collect()
    assert [(r.doc_id, r.item_id, r.coverage, len(r.tiles)) for r in found] == [(1, 5, 1.0, 2)]
    assert decontamination.benchmark_matches(none, items).count() == 0
    assert decontamination.benchmark_matches(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_inside_texts(spark):
    items = spark.createDataFrame([(1, "Name three primes"), (2, _prose(9, 20))],
                                  "item_id long, text string")
    texts = spark.createDataFrame(
        [(1, "Please name three primes, then add them up."), (2, "name three primes"),
         (3, "Name three large primes and add them up."), (4, "primes")], "doc_id long, text string")
    found = decontamination.benchmark_matches(texts, items).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, [tuple(t) for t in r.tiles]) for r in found) == [
        (1, 1, 1.0, [(0, 1, 3)]), (2, 1, 1.0, [(0, 0, 3)])]


def test_benchmark_matches_agree_with_a_plain_tiling(spark):
    """Spliced texts and items, each tiled by trying all places; also repeated rows."""
    pick = random.Random(4)
    sources = [_prose(40 + k, 40).split() for k in range(3)]

    def spliced(pieces):
        cuts = [(pick.choice(sources), pick.randrange(30), pick.randint(3, 14)) for _ in range(pieces)]
        return [w for source, at, size in cuts for w in source[at:at + size]]

    def covered(item, text):
        used_item, used_text, total = set(), set(), 0
        while True:
            best = (0, 0, 0)
            for i in range(len(item)):
                for t in range(len(text)):
                    n = 0
                    while (i + n < len(item) and t + n < len(text) and item[i + n] == text[t + n]
                           and i + n not in used_item and t + n not in used_text):
                        n += 1
                    best = max(best, (n, -i, -t))
            n, i, t = best
            if n < 5:
                return total / len(item)
            used_item.update(range(-i, n - i))
            used_text.update(range(-t, n - t))
            total += n

    items = [(i, spliced(3)) for i in range(8)]
    texts = [(i, spliced(5)) for i in range(25)]
    texts.append(texts[0])
    frame = lambda rows, name: spark.createDataFrame(
        [(i, " ".join(words)) for i, words in rows], f"{name} long, text string").repartition(3)
    got = collections.Counter((r.doc_id, r.item_id, round(r.coverage, 9)) for r in
                              decontamination.benchmark_matches(
                                  frame(texts, "doc_id"), frame(items, "item_id")).collect())
    expected = collections.Counter(
        (d, i, round(share, 9)) for d, text in texts for i, item in items
        if (share := covered(item, text)) >= 0.5)
    assert got == expected and expected


def test_secrets_and_their_masks(spark, none):
    # Credentials made up for this test.
    rows = [(1, "é password = 'abcdefghijkl' end", "a"), (2, "AKIAABCDEFGHIJKLMN and token: short", "b"),
            (3, "0123456789abcdef x9Fk2LmQ7vRt1ZpW8sYc3", "c"), (4, None, "d"),
            (5, "thequickbrownfoxjumpsoverthelazydog", "e")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans]
           for r in secrets_scan.find_secrets(texts).collect()}
    assert got == {1: [("assign", 2, 26)], 2: [("access", 0, 18)],
                   3: [("hex", 0, 16), ("entropy", 17, 38)], 4: [], 5: []}
    masked = secrets_scan.masked(texts)
    assert masked.columns == texts.columns
    assert {r.doc_id: r.text for r in masked.collect()} == {
        1: "é [assign]' end", 2: "[access] and token: short", 3: "[hex] [entropy]", 4: None,
        5: rows[4][1]}
    assert secrets_scan.find_secrets(none).count() == 0


def test_long_keys_are_secrets_whatever_they_contain(spark):
    # Random keys made up for this test.
    pick = random.Random(5)
    keys = [base64.b64encode(pick.randbytes(size)).decode() for size in [30, 66, 129, 258] * 25 + [1200]]
    keys += ["/" + keys[0], "AAAAAA" + keys[1], keys[2] + "your" + keys[2]]
    plain = ["/usr/lib/python3/site-packages/numpy/core", "docs/2024/01/15/ReleaseNotes/v2/index",
             "/opt/tools/x86_64-linux-gnu/bin/gcc12", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"]
    texts = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(keys + plain)],
                                  "doc_id long, text string")
    got = {r.doc_id: r.text for r in secrets_scan.masked(texts).collect()}
    assert [got[i] for i in range(len(keys))] == ["see [entropy] here"] * len(keys)
    assert [got[len(keys) + i] for i in range(len(plain))] == [f"see {t} here" for t in plain]


def test_names_and_identifiers_are_no_secrets(spark):
    # Titles, package names, identifiers and keys made up for this test.
    pick = random.Random(8)
    words = ("covid vaccination programme world cup final argentina france ubuntu desktop server "
             "release notes backup database report summer winter collection guide python module").split()
    names = []
    for i in range(400):
        some, number = pick.choices(words, k=4), str(pick.choice([7, 19, 64, 2022, 20240115]))
        some.insert(pick.randint(1, 4), number)
        names.append(["-".join(some), "_".join(some), "/".join(some),
                      "".join(w.title() for w in some if w != number) + number[:4]][i % 4])
    names += [str(uuid.UUID(int=pick.getrandbits(128))) for _ in range(100)]
    keys = [base64.urlsafe_b64encode(pick.randbytes(24)).decode() for _ in range(300)]
    texts = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(names + keys)],
                                  "doc_id long, text string")
    found = {r.doc_id for r in secrets_scan.find_secrets(texts).where("size(spans) > 0").collect()}
    assert len([i for i in found if i < len(names)]) < 0.02 * len(names)
    assert len([i for i in found if i >= len(names)]) >= 0.95 * len(keys)


def test_license_phrases_and_changed_notices(spark, none):
    notice = licenses.TEMPLATES["mit"].replace("copy, modify", "copy, tweak and modify")
    texts = spark.createDataFrame([(1, "Under the MIT-License, or Apache license."), (1, None),
                                   (2, "Some words first. " + notice)], "doc_id long, text string")
    got = {(r.doc_id, r.n_words): r for r in licenses.find_licenses(texts).collect()}
    assert [(p.at, p.label) for p in got[1, 7].places] == [(2, "mit"), (5, "apache")]
    assert not got[1, 0].places and not got[1, 0].notices
    (found,) = next(r for (i, _), r in got.items() if i == 2).notices
    assert (found.label, found.first_word) == ("mit", 3) and found.share > 0.8
    assert licenses.find_licenses(none).count() == 0


def test_notices_match_a_plain_word_comparison(spark):
    """Whole, cut and changed notices, beside a text that only shares some phrases."""
    words = {label: re.findall("[A-Za-z0-9]+", text.lower()) for label, text in licenses.TEMPLATES.items()}
    prose, rows, expected = _prose(6, 30).split(), [], {}
    for i, (label, notice) in enumerate(words.items()):
        for k, copy in enumerate((notice, notice[:20], notice[30:70] + ["changed"] + notice[70:],
                                  notice[:10])):
            rows.append((10 * i + k, " ".join(prose + copy + prose)))
            if len(copy) > 10:
                repeated = len(copy) - ("changed" in copy)
                expected[10 * i + k] = [(label, 30, 29 + len(copy), round(repeated / len(notice), 9))]
    rows.append((90, "Use of the software is permitted provided that the above copyright notice stays."))
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: [(n.label, n.first_word, n.last_word, round(n.share, 9)) for n in r.notices]
           for r in found.collect() if r.notices}
    assert got == expected
    own = spark.createDataFrame([("house", " ".join(prose))], "label string, text string")
    found = licenses.find_licenses(spark.createDataFrame(rows[:1], "doc_id long, text string"), own)
    assert [(n.label, n.share) for n in found.first().notices] == [("house", 1.0)] * 2


def test_the_share_of_good_texts_is_found_without_bad_ones():
    random = np.random.default_rng(2)
    good = lambda n: random.normal(2, 1, (n, 5))
    for share in (0.2, 0.5, 0.8):
        mixed = np.concatenate([good(int(4000 * share)), random.normal(-1, 1, (int(4000 * (1 - share)), 5))])
        assert abs(quality.class_prior(good(3000), random.permutation(mixed)) - share) < 0.08
    assert quality.class_prior(good(1), good(5)) == 0.5


def test_quality_is_learnt_from_good_and_unlabelled_texts(spark, none):
    rows = [(i, _prose(i, 60) if i % 4 else "$$$ ### " * 60) for i in range(400)]
    texts = spark.createDataFrame(rows + [(None, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 3)]
                                   + [(None, 1), (4, None)], "doc_id long, quality int")
    scored = quality.score(texts, quality.learn(texts, labels)).collect()
    right = [(r.score >= quality.GOOD_SCORE) == (r.doc_id % 4 > 0) for r in scored
             if r.doc_id is not None and r.doc_id < 400]
    assert np.mean(right) > 0.97
    assert all(0 <= r.score <= 1 for r in scored)
    assert quality.learn(texts, labels.limit(0)) is None
    assert quality.score(none.drop("score"), None).count() == 0

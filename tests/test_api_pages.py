"""API page jobs against a plain-Python parse of the stored responses."""

from __future__ import annotations

import json
import os

import pandas as pd

from ludex.sources import api_pages


def _responses(name="odd"):
    return pd.read_parquet(os.path.join(os.environ["TEST_DATA_DIR"], name, "api_responses.parquet"))


def _counted(df):
    ok = df[df["http_status"] == 200].sort_values(["fetched_at", "request_id"])
    return ok.groupby(["resource", "request_offset"]).tail(1)


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def test_game_records_match_python_parse(spark):
    df = _responses()
    counted = _counted(df[df["resource"] == "games"])
    expected = []
    for body in counted["body"]:
        for rec in json.loads(body):
            expected.append((rec.get("id"), rec.get("name"), rec.get("rating"),
                             json.dumps(rec["genres"]) if rec.get("genres") is not None else None,
                             rec.get("version_title")))
    got = api_pages.extract_api_pages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    rows = []
    for r in got.collect():
        genres = json.dumps(json.loads(r["genres"])) if r["genres"] is not None else None
        rows.append((r["id"], r["name"], r["rating"], genres, r["version_title"]))

    def key(t):
        return tuple((x is None, str(x)) for x in t)
    assert sorted(rows, key=key) == sorted(expected, key=key)
    assert {r["_dlt_load_id"] for r in got.select("_dlt_load_id").distinct().collect()} == {
        api_pages.FETCH_LOAD_ID}


def test_fetch_audit_and_drift_match_python(spark):
    df = _responses()
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    counted = _counted(df)
    audit = {r["resource"]: r for r in api_pages.page_fetch_audit(spark, root).collect()}
    drift = {(r["resource"], r["field"]): r for r in api_pages.api_schema_drift(spark, root).collect()}
    for resource, part in df.groupby("resource"):
        mine = counted[counted["resource"] == resource]
        records = [rec for body in mine["body"] for rec in json.loads(body)]
        a = audit[resource]
        assert a["requests"] == len(part)
        assert a["failed"] == int((part["http_status"] != 200).sum())
        assert a["records"] == len(records)
        ids = {json.dumps(r.get("id")) for r in records if r.get("id") is not None}
        assert a["distinct_ids"] == len(ids)
        last = mine.sort_values("request_offset").iloc[-1]["body"]
        assert a["ended_empty"] == (json.loads(last) == [])
        fields = {}
        for rec in records:
            for k, v in rec.items():
                fields.setdefault(k, [0, set()])
                fields[k][0] += 1
                fields[k][1].add(_kind(v))
        for k, (n, kinds) in fields.items():
            d = drift[(resource, k)]
            assert d["records_with_field"] == n and d["records_total"] == len(records)
            assert list(d["kinds"]) == sorted(kinds)

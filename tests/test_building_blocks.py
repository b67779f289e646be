"""Every building block runs on the odd tables; a few against brute force."""

from __future__ import annotations

import inspect
import json
import os

import pandas as pd
import pytest

from ludex.plans import building_blocks

BLOCKS = [name for name, fn in inspect.getmembers(building_blocks, inspect.isfunction)
          if fn.__module__ == building_blocks.__name__ and not name.startswith("_")
          and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]]


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("name", BLOCKS)
def test_block_runs(spark, name):
    df = getattr(building_blocks, name)(spark, _root())
    assert df.count() >= 0
    assert len(df.columns) > 0


def _newest(table):
    from decimal import Decimal
    g = pd.read_parquet(os.path.join(_root(), f"{table}.parquet"))
    keys = g["_dlt_load_id"].map(Decimal)
    return g[keys == keys.max()]


def test_unnest_ids_brute_force(spark):
    g = _newest("games")
    expected = sorted((int(i), p, int(x)) for i, arr in zip(g["id"], g["genres"])
                      if isinstance(arr, str) and arr.startswith("[")
                      for p, x in enumerate(json.loads(arr)))
    got = sorted((r["game_id"], r["position"], r["genre_id"])
                 for r in building_blocks.unnest_ids(spark, _root()).collect())
    assert got == expected


def test_distinct_rows_brute_force(spark):
    g = _newest("games")
    expected = len({tuple(None if pd.isna(v) else v for v in r)
                    for r in g.astype(object).itertuples(index=False)})
    assert building_blocks.distinct_rows(spark, _root()).count() == expected


def test_left_join_default_key(spark):
    g = _newest("games")
    rows = building_blocks.left_join_default_key(spark, _root()).collect()
    assert len(rows) == len(g)
    assert all(r["game_status_id"] is not None for r in rows)


def test_expanded_fields_keep_every_row(spark):
    g = _newest("games")
    df = building_blocks.select_and_expand_fields(spark, _root())
    assert df.count() == len(g)
    assert df.schema["cover"].dataType.simpleString() == "struct<id:bigint,image_id:string,url:string>"

"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import contextlib
import datetime
import io
import math
import os
import shutil

import numpy as np
import pandas as pd


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return float(f"{v:.10g}")
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return str(ts)
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _value(x)) for k, x in v.items()))
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_value(x) for x in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(rows, key=repr)


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, check_columns: bool = True):
    got = spark_df.toPandas()
    if check_columns:
        assert list(got.columns) == list(duck_pdf.columns)
    a, b = rows_of(got), rows_of(duck_pdf)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows\nonly spark: {only_a}\n"
                             f"only duckdb: {only_b}")


def plan_text(df, mode: str | None = None) -> str:
    """The physical plan as printed by ``explain()`` (or ``explain(mode)``)."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        if mode:
            df.explain(mode)
        else:
            df.explain()
    return buf.getvalue()


def copy_tables(source: str, target: str) -> None:
    """Copy the tables of a folder, but not who may write to them."""
    os.makedirs(target)
    for name in os.listdir(source):
        shutil.copyfile(os.path.join(source, name), os.path.join(target, name))

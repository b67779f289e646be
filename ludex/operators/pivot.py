"""Long-to-wide pivot over a fixed list of codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_max_columns(code: str, value: str,
                      names: Sequence[tuple[object, str]],
                      where: Column | None = None) -> list[Column]:
    """One ``max(value if code = k)`` column per (k, name), optionally only
    over rows meeting an extra condition."""
    cols = []
    for k, name in names:
        cond = F.col(code) == F.lit(k)
        if where is not None:
            cond = cond & where
        cols.append(F.max(F.when(cond, F.col(value))).alias(name))
    return cols


def pivot_max(df: DataFrame, keys: str | Sequence[str], code: str, value: str,
              names: Sequence[tuple[object, str]]) -> DataFrame:
    """Long to wide: one row per key, one column per listed code holding the
    greatest value of that code (NULL when the key has none).

    A key whose rows carry only unlisted codes still yields a row of NULLs,
    and a NULL key forms a group of its own.  This is a single conditional
    aggregate: partial aggregation runs before the shuffle, so a key holding
    a large share of the rows costs one buffer per map task, and there is one
    shuffle (``DataFrame.pivot`` would plan two).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(*pivot_max_columns(code, value, names))

"""Choosing one representative row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def representative_rows(df: DataFrame, keys: str | Sequence[str],
                        order: Sequence[str],
                        columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row greatest by ``order``.

    Remaining ties are broken by the other columns, so the choice is
    deterministic.  Implemented as ``max(struct(order..., rest...))`` per key,
    an aggregate with a partial step before the shuffle: a key with very many
    rows is reduced map-side instead of being sorted in one task, as a
    ``row_number`` window would.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    columns = list(columns) if columns is not None else [c for c in df.columns]
    rest = [c for c in columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c)
                                for c in columns if c not in keys])


def current_rows(df: DataFrame, key: str = "id",
                 order: Sequence[str] = ("updated_at", "checksum"),
                 columns: Sequence[str] | None = None) -> DataFrame:
    """The current version of each game in one load: greatest updated_at,
    then greatest checksum."""
    return representative_rows(df, key, order, columns)

"""Resolving embedded id lists into label text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions import parse_id_array


@dataclass(frozen=True)
class LabelList:
    """One id list to resolve: the JSON array column, the lookup table
    (``id`` and a label column) and the output column name."""

    ids_column: str
    lookup: DataFrame
    label_column: str
    output: str


def exploded_ids(df: DataFrame, key: str, ids_column: str,
                 kind: str | None = None) -> DataFrame:
    """One row per element of a JSON id array, with its position.

    NULL or empty arrays give no rows; repeated ids are kept.  Elements must
    be integers: another element fails the job.
    """
    out = df.select(F.col(key).alias("_key"),
                    F.posexplode(parse_id_array(ids_column)).alias("_pos", "_ref"))
    if kind is not None:
        out = out.withColumn("_kind", F.lit(kind))
    return out


def resolve_labels(df: DataFrame, key: str, lists: Sequence[LabelList],
                   key_alias: str | None = None,
                   separator: str = ", ", broadcast_lookups: bool = False) -> DataFrame:
    """Label text per key for one or more id lists, in one aggregation.

    Every row of ``df`` contributes each array element with its position;
    elements without a lookup match are dropped; the matched labels of a key
    are joined with ``separator`` ordered by array position, then label.  A
    key repeated in ``df`` contributes its labels again.  Keys with no match
    in any list get no row; a key matched in one list only has NULL for the
    others.

    All lists are exploded and stacked first, joined once to the stacked
    lookups (which are small and broadcast when their size is known to be
    bounded) and grouped once, so several lists cost a single shuffle, and
    labels are aggregated per key before any join back to the games, which
    avoids a genres-by-platforms blow-up.  ``broadcast_lookups`` broadcasts
    the stacked lookups; pass it only when their size is known to be small.
    """
    exploded = None
    dims = None
    for i, spec in enumerate(lists):
        kind = str(i)
        e = exploded_ids(df, key, spec.ids_column, kind)
        d = spec.lookup.select(F.lit(kind).alias("_kind"), F.col("id").alias("_ref"),
                               F.col(spec.label_column).alias("_label"))
        exploded = e if exploded is None else exploded.unionByName(e)
        dims = d if dims is None else dims.unionByName(d)
    if broadcast_lookups:
        # The caller has proven every lookup small; the hint goes on the stacked
        # lookups, because hints on the parts do not carry through the union.
        dims = F.broadcast(dims)
    matched = exploded.join(dims, ["_kind", "_ref"], "inner")
    aggs = [
        F.expr(f"listagg(_label, '{separator}') WITHIN GROUP (ORDER BY _pos, _label) "
               f"FILTER (WHERE _kind = '{i}')").alias(spec.output)
        for i, spec in enumerate(lists)
    ]
    return matched.groupBy(F.col("_key").alias(key_alias or key)).agg(*aggs)

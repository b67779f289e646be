"""Exact ranks within groups that stay balanced when one group is huge.

A ``Window.partitionBy(group).orderBy(value)`` sorts every group inside one
task, so a group holding a third of the rows becomes a third of the job in a
single task.  :func:`lower_counts` gives the same exact ranks without that:

1. rows are counted per (group, value), collapsing repeated values with a
   partial aggregation before any shuffle;
2. each group's distinct values are cut into ``buckets`` ranges at
   approximate quantiles (a sketch per group, cheap and bounded);
3. per (group, bucket) row and value counts are prefix-summed over the
   buckets of each group (a table of at most groups x buckets rows);
4. the remaining window runs per (group, bucket), so a hot group is spread
   over ``buckets`` tasks.

The quantiles only balance the work; the counts are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def lower_counts(df: DataFrame, keys: Sequence[str], value: str | Column,
                 buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per (keys, value) with non-NULL value: ``lower_rows`` (rows of the group
    with a strictly lower value), ``lower_values`` (distinct strictly lower
    values), ``value_rows`` (rows holding this value) and ``group_rows``."""
    keys = list(keys)
    v = value if isinstance(value, Column) else F.col(value)
    counted = (df.where(v.isNotNull()).groupBy(*keys, v.alias("_v"))
               .agg(F.count("*").alias("value_rows")))
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = counted.groupBy(*keys).agg(
        F.array_distinct(F.percentile_approx("_v", cuts, 1000)).alias("_bounds"))
    bucketed = (counted.join(bounds, keys, "left")
                .withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < F.col("_v"))))
                .drop("_bounds"))
    per_bucket = bucketed.groupBy(*keys, "_bucket").agg(
        F.sum("value_rows").alias("_bucket_rows"), F.count("*").alias("_bucket_values"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = per_bucket.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_bucket_values").over(before), F.lit(0)).alias("_values_before"),
        F.sum("_bucket_rows").over(whole).alias("group_rows"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy("_v")
    inside_before = inside.rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.select(
        *keys, "_bucket", "_v", "value_rows",
        F.coalesce(F.sum("value_rows").over(inside_before), F.lit(0)).alias("_rows_in"),
        (F.row_number().over(inside) - 1).alias("_values_in"))
    return (ranked.join(offsets, [*keys, "_bucket"])
            .select(*keys, F.col("_v").alias("value"),
                    (F.col("_rows_before") + F.col("_rows_in")).cast("bigint").alias("lower_rows"),
                    (F.col("_values_before") + F.col("_values_in")).cast("bigint")
                    .alias("lower_values"),
                    F.col("value_rows").cast("bigint"),
                    F.col("group_rows").cast("bigint")))


def with_ranks(df: DataFrame, keys: Sequence[str], value: str, descending: bool = True,
               buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``df`` (rows with non-NULL value) with exact ``rank`` (1 + rows ranked
    strictly ahead), ``dense_rank`` (1 + distinct values ahead),
    ``percent_rank`` ((rank - 1) / (n - 1), 0 for a single row) and
    ``group_rows`` within ``keys``, ordered by ``value``."""
    key = -F.col(value) if descending else F.col(value)
    ranks = lower_counts(df, keys, key, buckets)
    joined = (df.where(F.col(value).isNotNull()).withColumn("_rank_key", key)
              .join(ranks.withColumnRenamed("value", "_rank_key"), [*keys, "_rank_key"]))
    return joined.select(
        *[c for c in df.columns],
        (F.col("lower_rows") + 1).cast("int").alias("rank"),
        (F.col("lower_values") + 1).cast("int").alias("dense_rank"),
        F.when(F.col("group_rows") > 1,
               F.col("lower_rows") / (F.col("group_rows") - 1)).otherwise(F.lit(0.0))
        .alias("percent_rank"),
        "group_rows")


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    salts: int = 32, salt_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (ties broken by the
    order's later columns), with ``row_number`` 1..n.

    Rows are first cut to ``n`` per (group, salt) and only the survivors are
    ranked per group, so a group of any size is sorted in pieces of about
    size / ``salts`` plus a final ``salts * n`` rows.  ``salt_by`` names the
    columns hashed into the salt (all columns by default).
    """
    keys = list(keys)
    salt_cols = [F.col(c) for c in (salt_by or df.columns)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salts)))
    first = Window.partitionBy(*keys, "_salt").orderBy(*order)
    survivors = (salted.withColumn("_rn", F.row_number().over(first))
                 .where(F.col("_rn") <= n).drop("_rn", "_salt"))
    final = Window.partitionBy(*keys).orderBy(*order)
    return (survivors.withColumn("row_number", F.row_number().over(final))
            .where(F.col("row_number") <= n))

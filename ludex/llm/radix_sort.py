"""Global ranks by a distributed radix sort.

Keys are sorted digit by digit, the least significant first.  Each pass is a
stable counting sort: every block counts its digits, sums over digits and
blocks give the first place of each digit of each block, and the block's rows
move there in their order.  After the last pass a row's place is its rank.

A block has a fixed number of places, so equal keys are spread like any others,
and no task or table grows with a key's share of the rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.storage import stored

BLOCK_ROWS = 1 << 20
DIGIT_BITS = 12


def _moved(block: pa.Table, offsets: pa.Table) -> pa.Table:
    """Give each row of a block its new place, by the block's digit offsets."""
    block = block.take(np.argsort(block["place"].to_numpy(), kind="stable"))
    digits = block["digit"].to_numpy()
    order = np.argsort(digits, kind="stable")
    first = np.zeros(1 << DIGIT_BITS, np.int64)
    first[offsets["of_digit"].to_numpy()] = offsets["first"].to_numpy()
    ordered = digits[order]
    same_before = np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
    return (block.take(order).drop_columns(["digit", "block", "place"])
            .append_column("place", pa.array(first[ordered] + same_before, pa.int64())))


def _counting_pass(rows: DataFrame, block: Column, digit: Column) -> DataFrame:
    dealt = rows.select("*", block.alias("block"), digit.cast("int").alias("digit"))
    counts = dealt.groupBy("block", "digit").count()
    digits = counts.groupBy("digit").agg(F.sum("count").alias("all"))
    smaller = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.join(
        F.broadcast(digits.select("digit", F.coalesce(F.sum("all").over(smaller), F.lit(0))
                                  .alias("base"))), "digit").select(
        F.col("block").alias("of_block"), F.col("digit").alias("of_digit"), (F.col("base") + F.coalesce(F.sum("count").over(earlier), F.lit(0)))
        .alias("first"))
    schema = rows.drop("place").withColumn("place", F.lit(0).cast("long")).schema
    return stored(dealt.groupBy("block").cogroup(offsets.groupBy("of_block"))
                  .applyInArrow(_moved, schema), "places")


def with_places(rows: DataFrame, *keys: str) -> DataFrame:
    """Add ``place``, a row's position from 0 in ascending order of ``keys``.

    The keys are long columns, the most significant first; nulls come last.
    Rows with equal keys take neighbouring places.  Every pass writes all rows
    to the shared folder, so carry few columns.
    """
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "places")
    bounds = rows.agg(*[f(k) for k in keys for f in (F.min, F.max)]).first()
    block = F.shiftright("place", 33)  # the stored partition that a row came from
    for i in reversed(range(len(keys))):
        low, high = bounds[2 * i], bounds[2 * i + 1]
        if low is None:
            continue
        for shift in range(0, (high - low + 1).bit_length(), DIGIT_BITS):
            value = F.coalesce(F.col(keys[i]) - F.lit(low), F.lit(high - low + 1))
            digit = F.shiftrightunsigned(value, shift).bitwiseAND((1 << DIGIT_BITS) - 1)
            rows = _counting_pass(rows, block, digit)
            block = F.floor(F.col("place") / F.lit(BLOCK_ROWS))
    return rows

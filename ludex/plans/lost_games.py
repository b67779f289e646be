"""Games of the newest load that a new fetch no longer contains.

The API returns games in ascending id order, page by page.  A missing id inside
the range of a page was removed at the source; one between pages may have been
skipped because the pages shifted while they were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.plans.summaries import current_games
from ludex.sources import api_pages
from ludex.sources.catalog import Catalog

#: Ids are searched in ranges of 2 ** RANGE_BITS.
RANGE_BITS = 17


def greatest_before(points: DataFrame, ranges: DataFrame, key: str, value: str) -> DataFrame:
    """``points`` (``id``) with ``found``: the greatest ``value`` of the rows of
    ``ranges`` whose ``key`` is less than the id, NULL if there are none.

    Ids are dealt into ranges.  What earlier ranges hold is carried over as one
    number each, so no task sees all rows.
    """
    rows = points.select("id", F.lit(None).cast("bigint").alias("value"), F.lit(True).alias("point")) \
        .unionByName(ranges.select(F.col(key).alias("id"), F.col(value).alias("value"),
                                   F.lit(False).alias("point"))) \
        .withColumn("range", F.shiftright("id", RANGE_BITS))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("range").agg(F.max("value").alias("most")).select(
        "range", F.max("most").over(earlier).alias("carried"))
    inside = (Window.partitionBy("range").orderBy("id")
              .rangeBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("inside", F.max("value").over(inside)).where("point")
            .join(carried, "range").select("id", F.greatest("carried", "inside").alias("found")))


def lost_games_of(cat: Catalog) -> DataFrame:
    """Games missing from the fetched pages: ``id``, ``name``, whether paging may
    have skipped them and the offset from which to fetch them again."""
    pages = api_pages.counted_responses(cat.table(api_pages.RESPONSES), [api_pages.GAMES_RESOURCE])
    ids = pages.select(F.col("request_offset").cast("bigint").alias("request_offset"),
                       F.from_json("body", "array<struct<id: bigint>>").getField("id").alias("ids"))
    spans = ids.select("request_offset", F.array_min("ids").alias("low"),
                       F.array_max("ids").alias("high")).where("low is not null")
    lost = (current_games(cat).select("id", "name").where("id is not null")
            .join(ids.select(F.explode("ids").alias("id")), "id", "left_anti"))
    around = greatest_before(lost, spans, "low", "high").withColumnRenamed("found", "reach")
    offsets = greatest_before(lost, spans, "high", "request_offset")
    skipped = ~F.coalesce(F.col("reach") > F.col("id"), F.lit(False))
    return lost.join(around, "id").join(offsets, "id").select(
        "id", "name", skipped.alias("maybe_skipped"),
        F.when(skipped, F.coalesce("found", F.lit(0))).cast("bigint").alias("refetch_offset"))


def fetch_lost_games(spark: SparkSession, root: str) -> DataFrame:
    return lost_games_of(Catalog(spark, root))

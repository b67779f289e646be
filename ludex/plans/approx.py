"""Cheap estimates for dashboards over very large catalogs.

* Distinct games per platform: a HyperLogLog++ sketch per platform, merged
  across tasks (no shuffle of (platform, game) pairs).  Platforms whose
  estimate is small are then counted exactly over just their rows, so small
  counts are exact while the large ones stay cheap.
* Rating quantiles per genre: ``percentile_approx`` keeps a bounded summary
  per genre instead of sorting every rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions import try_parse_id_array
from ludex.plans.summaries import current_games, genre_members
from ludex.sources.catalog import GAMES, Catalog

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Platforms estimated below this many games are counted exactly.
EXACT_BELOW = 1000
# Accuracy of the quantile summaries (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def platform_pairs(cat: Catalog) -> DataFrame:
    return (cat.newest(GAMES)
            .select("id", F.explode(try_parse_id_array("platforms")).alias("platform_id"))
            .where(F.col("platform_id").isNotNull()))


def approx_distinct_games_per_platform_of(cat: Catalog, rsd: float = DISTINCT_RSD,
                                          exact_below: int = EXACT_BELOW) -> DataFrame:
    pairs = platform_pairs(cat)
    estimates = pairs.groupBy("platform_id").agg(
        F.approx_count_distinct("id", rsd).alias("_estimate"))
    small = estimates.where(F.col("_estimate") < exact_below).select("platform_id")
    # Only the rows of platforms with small estimates are deduplicated exactly:
    # at most exact_below-ish distinct ids each.  The list of such platforms is
    # small in practice, but has no proven bound, so adaptive execution picks
    # the join strategy from its real size.
    exact = (pairs.join(small, "platform_id", "left_semi")
             .groupBy("platform_id").agg(F.count_distinct("id").alias("_exact")))
    return (estimates.join(exact, "platform_id", "left")
            .select("platform_id",
                    F.coalesce(F.col("_exact"), F.col("_estimate")).cast("double")
                    .alias("approx_games")))


def approx_rating_quantiles_of(cat: Catalog, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    games = current_games(cat)
    rated = (genre_members(cat, games)
             .join(games.select(F.col("id").alias("game_id"), "rating"), "game_id")
             .where(F.col("rating").isNotNull()))
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return rated.groupBy("genre_id").agg(
        F.count("*").cast("bigint").alias("rated_games"), q.alias("_q")
    ).select("genre_id", "rated_games", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_games_per_platform(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_games_per_platform_of(Catalog(spark, root))


def approx_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_rating_quantiles_of(Catalog(spark, root))

"""Catalog summaries over the current games.

The current games are the newest games load with one row per id (greatest
``updated_at``, then greatest ``checksum``).  A game's genres and platforms
are the distinct ids of its lists that the newest lookup load knows.

Group-level counts are plain aggregations with partial aggregation before
the shuffle, so a genre or platform that holds most games costs no more than
any other.  Ranks within a group use :mod:`ludex.operators.ranking`, which
stays balanced when one group is huge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.functions import epoch_to_date, epoch_to_year, try_parse_id_array
from ludex.operators import current_rows
from ludex.operators.ranking import with_ranks
from ludex.plans.models import stored_dashboard
from ludex.sources.catalog import GAMES, GENRES, PLATFORMS, Catalog

DEFAULT_AS_OF = dt.date(2026, 3, 3)


def current_games(cat: Catalog) -> DataFrame:
    """One row per game of the newest load: the latest version of it."""
    return current_rows(cat.newest(GAMES))


def known_members(games: DataFrame, ids_column: str, lookup: DataFrame,
                  member: str) -> DataFrame:
    """Distinct (game_id, member id) pairs for the ids of a JSON list column
    that the lookup knows.  Unparseable lists and unknown ids give nothing."""
    pairs = games.select(F.col("id").alias("game_id"),
                         F.explode(F.array_distinct(try_parse_id_array(ids_column)))
                         .alias(member)).where(F.col(member).isNotNull())
    known = lookup.select(F.col("id").alias(member))
    return pairs.join(known, member, "left_semi")


def genre_members(cat: Catalog, games: DataFrame) -> DataFrame:
    return known_members(games, "genres", cat.lookup(GENRES), "genre_id")


def platform_members(cat: Catalog, games: DataFrame) -> DataFrame:
    return known_members(games, "platforms", cat.lookup(PLATFORMS), "platform_id")


def _release_date() -> Column:
    return epoch_to_date("first_release_date")


def _rated() -> Column:
    return F.count("rating").cast("bigint")


# -- per genre / platform ------------------------------------------------------------
def genre_summary_of(cat: Catalog, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    games = current_games(cat)
    members = genre_members(cat, games)
    names = cat.lookup(GENRES).select(F.col("id").alias("genre_id"),
                                      F.col("name").alias("genre_name"))
    stats = (members.join(games.withColumnRenamed("id", "game_id"), "game_id")
             .groupBy("genre_id").agg(
                 F.count("*").cast("bigint").alias("games"),
                 _rated().alias("rated_games"),
                 F.avg("rating").alias("avg_rating"),
                 F.coalesce(F.sum("rating_count"), F.lit(0)).cast("bigint").alias("rating_votes"),
                 F.count_if(_release_date() > F.lit(as_of)).cast("bigint")
                 .alias("upcoming_games")))
    return stats.join(names, "genre_id").select(
        "genre_id", "genre_name", "games", "rated_games", "avg_rating", "rating_votes",
        "upcoming_games")


def platform_summary_of(cat: Catalog, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    games = current_games(cat)
    members = platform_members(cat, games)
    per_game = members.groupBy("game_id").agg(F.count("*").alias("_platforms"))
    names = cat.lookup(PLATFORMS).select(F.col("id").alias("platform_id"),
                                         F.col("name").alias("platform_name"))
    release = _release_date()
    stats = (members.join(per_game, "game_id")
             .join(games.withColumnRenamed("id", "game_id"), "game_id")
             .groupBy("platform_id").agg(
                 F.count("*").cast("bigint").alias("games"),
                 _rated().alias("rated_games"),
                 F.avg("rating").alias("avg_rating"),
                 F.count_if(F.col("_platforms") == 1).cast("bigint").alias("exclusive_games"),
                 F.max(F.when(release <= F.lit(as_of), release)).alias("latest_release")))
    return stats.join(names, "platform_id").select(
        "platform_id", "platform_name", "games", "rated_games", "avg_rating",
        "exclusive_games", "latest_release")


def genre_platform_cube_of(cat: Catalog) -> DataFrame:
    """Distinct games per (genre, platform), per genre, per platform and in
    all.  Each level is a separate exact count; pairs are formed per game
    only from its own (short) lists."""
    games = current_games(cat).select("id", "genres", "platforms")
    g = genre_members(cat, games)
    p = platform_members(cat, games)
    both = (g.join(p, "game_id").groupBy("genre_id", "platform_id")
            .agg(F.count("*").alias("games"))
            .select(F.lit("both").alias("level"), "genre_id", "platform_id", "games"))
    by_genre = g.groupBy("genre_id").agg(F.count("*").alias("games")).select(
        F.lit("genre").alias("level"), "genre_id", F.lit(None).cast("bigint").alias("platform_id"),
        "games")
    by_platform = p.groupBy("platform_id").agg(F.count("*").alias("games")).select(
        F.lit("platform").alias("level"), F.lit(None).cast("bigint").alias("genre_id"),
        "platform_id", "games")
    total = games.agg(F.count("*").alias("games")).select(
        F.lit("all").alias("level"), F.lit(None).cast("bigint").alias("genre_id"),
        F.lit(None).cast("bigint").alias("platform_id"), "games")
    return (both.unionByName(by_genre).unionByName(by_platform).unionByName(total)
            .withColumn("games", F.col("games").cast("bigint")))


# -- per release year / month ------------------------------------------------------
def release_year_summary_of(cat: Catalog) -> DataFrame:
    games = (current_games(cat).where(F.col("first_release_date").isNotNull())
             .withColumn("release_year", epoch_to_year("first_release_date")))
    stats = games.rollup("release_year", "game_type").agg(
        F.grouping_id().alias("_gid"),
        F.count("*").cast("bigint").alias("games"),
        _rated().alias("rated_games"),
        F.avg("rating").alias("avg_rating"),
        F.avg("total_rating").alias("avg_total_rating"))
    return (stats.where(F.col("_gid") < 3)
            .select(F.when(F.col("_gid") == 0, "year_type").otherwise("year").alias("level"),
                    F.col("release_year").cast("int"), "game_type", "games", "rated_games",
                    "avg_rating", "avg_total_rating"))


def upcoming_release_calendar_of(cat: Catalog, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    release = _release_date()
    games = current_games(cat).where(release > F.lit(as_of)).withColumn(
        "release_month", F.trunc(release, "month"))
    return games.groupBy("release_month").agg(
        F.count("*").cast("bigint").alias("games"),
        F.count("hypes").cast("bigint").alias("hyped_games"),
        F.coalesce(F.sum("hypes"), F.lit(0)).cast("bigint").alias("total_hypes"),
        F.max_by("id", F.when(F.col("hypes").isNotNull(),
                              F.struct(F.col("hypes"), (-F.col("id")).alias("i"))))
        .alias("top_game_id"))


def monthly_new_games_cumulative_of(cat: Catalog) -> DataFrame:
    """New games per UTC month of created_at, every month from the first to
    the last present, with a running total.  The month axis holds one row
    per calendar month, so its window is small whatever the catalog size."""
    games = current_games(cat).withColumn("month", F.trunc(epoch_to_date("created_at"), "month"))
    counts = games.groupBy("month").agg(F.count("*").alias("new_games"))
    span = counts.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH")))
                         .alias("month"))
    timeline = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (months.join(counts, "month", "left")
            .select("month", F.coalesce("new_games", F.lit(0)).cast("bigint").alias("new_games"))
            .withColumn("cumulative_games",
                        F.sum("new_games").over(timeline).cast("bigint")))


# -- ranks ---------------------------------------------------------------------------
def top_rated_per_genre_of(cat: Catalog, k: int = 10, min_count: int = 10) -> DataFrame:
    games = current_games(cat)
    candidates = (games.where(F.col("rating").isNotNull()
                              & (F.col("rating_count") >= F.lit(min_count)))
                  .select(F.col("id").alias("game_id"), "name", "rating", "rating_count"))
    members = genre_members(cat, games)
    ranked = with_ranks(members.join(candidates, "game_id"), ["genre_id"], "rating",
                        descending=True)
    return (ranked.where(F.col("rank") <= F.lit(k))
            .select("genre_id", "game_id", "rank", "name", "rating", "rating_count"))


def rating_percentile_in_year_of(cat: Catalog) -> DataFrame:
    games = (current_games(cat)
             .where(F.col("rating").isNotNull() & F.col("first_release_date").isNotNull())
             .select(F.col("id").alias("game_id"),
                     epoch_to_year("first_release_date").cast("int").alias("release_year"),
                     "rating"))
    ranked = with_ranks(games, ["release_year"], "rating", descending=False)
    return ranked.select("game_id", "release_year", "rating", "percent_rank")


def rating_histogram_of(cat: Catalog) -> DataFrame:
    r = F.col("rating")
    band = (F.when(r >= 100, 90).when(r < 0, 0)
            .otherwise((F.floor(r / 10) * 10).cast("int")))
    return (current_games(cat).where(r.isNotNull())
            .groupBy("game_type", band.cast("int").alias("band"))
            .agg(F.count("*").cast("bigint").alias("games")))


def genre_cooccurrence_of(cat: Catalog) -> DataFrame:
    """Pairs of genres given to the same game, with games holding both and
    their Jaccard share.  Pairs come from each game's own list (a handful of
    ids), never from all games of a genre."""
    games = current_games(cat).select("id", "genres")
    members = genre_members(cat, games)
    a = members.select("game_id", F.col("genre_id").alias("genre_a"))
    b = members.select("game_id", F.col("genre_id").alias("genre_b"))
    pairs = (a.join(b, "game_id").where(F.col("genre_a") < F.col("genre_b"))
             .groupBy("genre_a", "genre_b").agg(F.count("*").alias("games")))
    sizes = members.groupBy("genre_id").agg(F.count("*").alias("n"))
    sa = sizes.select(F.col("genre_id").alias("genre_a"), F.col("n").alias("na"))
    sb = sizes.select(F.col("genre_id").alias("genre_b"), F.col("n").alias("nb"))
    return (pairs.join(sa, "genre_a").join(sb, "genre_b")
            .select("genre_a", "genre_b", F.col("games").cast("bigint"),
                    (F.col("games") / (F.col("na") + F.col("nb") - F.col("games")))
                    .alias("jaccard")))


def status_type_breakdown_of(dashboard: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return dashboard.groupBy("game_type_name", "game_status_name").agg(
        F.count("*").cast("bigint").alias("rows"),
        F.count("rating").cast("bigint").alias("rated"),
        F.count_if(F.col("first_release_date") > F.lit(as_of)).cast("bigint").alias("upcoming"))


# -- queries over a catalog folder --------------------------------------------------
def genre_summary(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return genre_summary_of(Catalog(spark, root), as_of)


def platform_summary(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return platform_summary_of(Catalog(spark, root), as_of)


def genre_platform_cube(spark: SparkSession, root: str) -> DataFrame:
    return genre_platform_cube_of(Catalog(spark, root))


def release_year_summary(spark: SparkSession, root: str) -> DataFrame:
    return release_year_summary_of(Catalog(spark, root))


def upcoming_release_calendar(spark: SparkSession, root: str,
                              as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return upcoming_release_calendar_of(Catalog(spark, root), as_of)


def monthly_new_games_cumulative(spark: SparkSession, root: str) -> DataFrame:
    return monthly_new_games_cumulative_of(Catalog(spark, root))


def top_rated_per_genre(spark: SparkSession, root: str, k: int = 10,
                        min_count: int = 10) -> DataFrame:
    return top_rated_per_genre_of(Catalog(spark, root), k, min_count)


def rating_percentile_in_year(spark: SparkSession, root: str) -> DataFrame:
    return rating_percentile_in_year_of(Catalog(spark, root))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    return rating_histogram_of(Catalog(spark, root))


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return genre_cooccurrence_of(Catalog(spark, root))


def status_type_breakdown(spark: SparkSession, root: str,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return status_type_breakdown_of(stored_dashboard(spark, root), as_of)


# -- reference SQL (DuckDB) over views named after the landed tables -----------------
def _newest(table: str) -> str:
    return (f"(SELECT * FROM {table} WHERE TRY_CAST(_dlt_load_id AS DECIMAL(38,18)) = "
            f"(SELECT max(TRY_CAST(_dlt_load_id AS DECIMAL(38,18))) FROM {table}))")


# Games columns after id, updated_at and checksum, in landed order: they break
# the remaining ties, greatest first, a value before NULL.
_GAME_TIEBREAK = ["name", "slug", "summary", "first_release_date", "created_at", "cover",
                  "parent_game", "url", "game_type", "game_status", "genres", "platforms",
                  "hypes", "rating", "rating_count", "total_rating", "total_rating_count",
                  "aggregated_rating", "aggregated_rating_count", "_dlt_load_id"]

CURRENT_GAMES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, checksum DESC,
    {', '.join(c + ' DESC NULLS LAST' for c in _GAME_TIEBREAK)}) AS rn
  FROM {_newest('games')}) WHERE rn = 1
"""


def _members_sql(column: str, lookup: str, member: str) -> str:
    return f"""
SELECT DISTINCT c.id AS game_id, TRY_CAST(t.x AS BIGINT) AS {member}
FROM cur c, unnest(CASE WHEN json_valid(c.{column}) THEN from_json(c.{column}, '["VARCHAR"]') END) AS t(x)
WHERE TRY_CAST(t.x AS BIGINT) IN (SELECT id FROM {_newest(lookup)})
"""


_WITH_CURRENT = (f"WITH cur AS ({CURRENT_GAMES_SQL}), gm AS ({_members_sql('genres', 'genres', 'genre_id')}), "
                 f"pm AS ({_members_sql('platforms', 'platforms', 'platform_id')})")
_RELEASE = "(DATE '1970-01-01' + CAST(floor(c.first_release_date / 86400) AS INTEGER))"

GENRE_SUMMARY_SQL = f"""{_WITH_CURRENT}
SELECT gm.genre_id, g.name AS genre_name, count(*) AS games, count(c.rating) AS rated_games,
  avg(c.rating) AS avg_rating, coalesce(sum(c.rating_count), 0) AS rating_votes,
  count(*) FILTER (WHERE {_RELEASE} > DATE '2026-03-03') AS upcoming_games
FROM gm JOIN cur c ON c.id = gm.game_id JOIN {_newest('genres')} g ON g.id = gm.genre_id
GROUP BY gm.genre_id, g.name
"""

PLATFORM_SUMMARY_SQL = f"""{_WITH_CURRENT},
per_game AS (SELECT game_id, count(*) AS n FROM pm GROUP BY game_id)
SELECT pm.platform_id, p.name AS platform_name, count(*) AS games, count(c.rating) AS rated_games,
  avg(c.rating) AS avg_rating, count(*) FILTER (WHERE per_game.n = 1) AS exclusive_games,
  max({_RELEASE}) FILTER (WHERE {_RELEASE} <= DATE '2026-03-03') AS latest_release
FROM pm JOIN per_game USING (game_id) JOIN cur c ON c.id = pm.game_id
JOIN {_newest('platforms')} p ON p.id = pm.platform_id
GROUP BY pm.platform_id, p.name
"""

GENRE_PLATFORM_CUBE_SQL = f"""{_WITH_CURRENT}
SELECT 'both' AS level, gm.genre_id, pm.platform_id, count(DISTINCT gm.game_id) AS games
FROM gm JOIN pm USING (game_id) GROUP BY gm.genre_id, pm.platform_id
UNION ALL SELECT 'genre', genre_id, NULL, count(DISTINCT game_id) FROM gm GROUP BY genre_id
UNION ALL SELECT 'platform', NULL, platform_id, count(DISTINCT game_id) FROM pm GROUP BY platform_id
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM cur
"""

RELEASE_YEAR_SUMMARY_SQL = f"""WITH cur AS ({CURRENT_GAMES_SQL}),
y AS (SELECT c.*, CAST(year({_RELEASE}) AS INTEGER) AS release_year FROM cur c
      WHERE c.first_release_date IS NOT NULL)
SELECT 'year_type' AS level, release_year, game_type, count(*) AS games, count(rating) AS rated_games,
  avg(rating) AS avg_rating, avg(total_rating) AS avg_total_rating FROM y GROUP BY release_year, game_type
UNION ALL
SELECT 'year', release_year, NULL, count(*), count(rating), avg(rating), avg(total_rating)
FROM y GROUP BY release_year
"""

UPCOMING_RELEASE_CALENDAR_SQL = f"""WITH cur AS ({CURRENT_GAMES_SQL}),
u AS (SELECT c.*, date_trunc('month', {_RELEASE}) AS release_month FROM cur c
      WHERE {_RELEASE} > DATE '2026-03-03')
SELECT CAST(release_month AS DATE) AS release_month, count(*) AS games, count(hypes) AS hyped_games,
  coalesce(sum(hypes), 0) AS total_hypes,
  arg_max(id, (hypes, -id)) FILTER (WHERE hypes IS NOT NULL) AS top_game_id
FROM u GROUP BY release_month
"""

TOP_RATED_PER_GENRE_SQL = f"""{_WITH_CURRENT},
r AS (SELECT gm.genre_id, c.id AS game_id,
        rank() OVER (PARTITION BY gm.genre_id ORDER BY c.rating DESC) AS rank,
        c.name, c.rating, c.rating_count
      FROM gm JOIN cur c ON c.id = gm.game_id
      WHERE c.rating IS NOT NULL AND c.rating_count >= 10)
SELECT genre_id, game_id, CAST(rank AS INTEGER) AS rank, name, rating, rating_count FROM r WHERE rank <= 10
"""

RATING_PERCENTILE_IN_YEAR_SQL = f"""WITH cur AS ({CURRENT_GAMES_SQL}),
y AS (SELECT c.id AS game_id, CAST(year({_RELEASE}) AS INTEGER) AS release_year, c.rating FROM cur c
      WHERE c.rating IS NOT NULL AND c.first_release_date IS NOT NULL)
SELECT game_id, release_year, rating,
  percent_rank() OVER (PARTITION BY release_year ORDER BY rating) AS percent_rank
FROM y
"""

MONTHLY_NEW_GAMES_CUMULATIVE_SQL = f"""WITH cur AS ({CURRENT_GAMES_SQL}),
m AS (SELECT date_trunc('month', DATE '1970-01-01' + CAST(floor(created_at / 86400) AS INTEGER)) AS month
      FROM cur),
c AS (SELECT month, count(*) AS n FROM m GROUP BY month),
axis AS (SELECT unnest(generate_series((SELECT min(month) FROM c), (SELECT max(month) FROM c),
                                       INTERVAL 1 MONTH)) AS month)
SELECT CAST(axis.month AS DATE) AS month, coalesce(c.n, 0) AS new_games,
  sum(coalesce(c.n, 0)) OVER (ORDER BY axis.month) AS cumulative_games
FROM axis LEFT JOIN c ON c.month = axis.month
"""

GENRE_COOCCURRENCE_SQL = f"""{_WITH_CURRENT},
sizes AS (SELECT genre_id, count(*) AS n FROM gm GROUP BY genre_id),
pairs AS (SELECT a.genre_id AS genre_a, b.genre_id AS genre_b, count(*) AS games
          FROM gm a JOIN gm b ON a.game_id = b.game_id AND a.genre_id < b.genre_id
          GROUP BY 1, 2)
SELECT genre_a, genre_b, games, games / (sa.n + sb.n - games) AS jaccard
FROM pairs JOIN sizes sa ON sa.genre_id = genre_a JOIN sizes sb ON sb.genre_id = genre_b
"""

RATING_HISTOGRAM_SQL = f"""WITH cur AS ({CURRENT_GAMES_SQL})
SELECT game_type, CAST(CASE WHEN rating >= 100 THEN 90 WHEN rating < 0 THEN 0
                            ELSE floor(rating / 10) * 10 END AS INTEGER) AS band,
  count(*) AS games
FROM cur WHERE rating IS NOT NULL GROUP BY 1, 2
"""


def _dashboard_sql() -> str:
    from ludex.plans.models import GAMES_DASHBOARD_SQL
    return GAMES_DASHBOARD_SQL


STATUS_TYPE_BREAKDOWN_SQL = f"""
SELECT game_type_name, game_status_name, count(*) AS rows, count(rating) AS rated,
  count(*) FILTER (WHERE first_release_date > DATE '2026-03-03') AS upcoming
FROM ({_dashboard_sql()}) AS d GROUP BY 1, 2
"""

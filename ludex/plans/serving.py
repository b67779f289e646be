"""Queries of the catalog screens, served from the stored dashboard.

The screens read nine dashboard columns.  :func:`serving_frame` keeps them
persisted (memory, spilling to disk) and reuses them until the next refresh
or for one day, like the interactive app's cache.  Every screen query is a
filter over that frame followed by a distributed top-k (``orderBy`` +
``offset`` + ``limit``), so no query sorts the whole catalog.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.functions import (
    literal_title_match,
    rating_label,
    regex_title_match,
    release_label,
    update_label,
)
from ludex.operators import is_descending, page_count, paginate, sort_order
from ludex.operators.paging import ROWS_PER_PAGE
from ludex.plans.models import STORE_SCORE_COLUMNS, stored_dashboard

SERVING_COLUMNS = ["id", "name", "cover_url", "rating", "rating_count", "catalog_url",
                   "first_release_date", "hypes", "load_timestamp"]
CACHE_TTL_SECONDS = 86_400
# The catalog's reference "today" for release questions: the date of its
# newest landed load.  Pass ``as_of=datetime.date.today()`` for a live catalog.
DEFAULT_AS_OF = dt.date(2026, 3, 3)

POPULAR_SORTS = ("rating_count", "rating")
UPCOMING_SORTS = ("first_release_date", "hypes")


# -- the cached frame ----------------------------------------------------------
@dataclass
class _Entry:
    frame: DataFrame
    loaded_at: float
    application: str


class ServingCache:
    """Persisted serving frames, one per catalog folder.

    A frame is reused while it is younger than ``ttl`` seconds and no refresh
    has invalidated it; otherwise the next read loads it afresh from the
    stored dashboard and the old copy is unpersisted.
    """

    def __init__(self, ttl: float = CACHE_TTL_SECONDS,
                 clock: Callable[[], float] = time.monotonic):
        self.ttl = ttl
        self.clock = clock
        self._entries: dict[str, _Entry] = {}
        self._lock = threading.RLock()

    def get(self, spark: SparkSession, root: str) -> DataFrame:
        key = root.rstrip("/")
        with self._lock:
            entry = self._entries.get(key)
            now = self.clock()
            application = spark.sparkContext.applicationId
            if entry is not None and entry.application != application:
                entry = None  # its session has ended, and its copy with it
            if entry is not None and now - entry.loaded_at < self.ttl:
                return entry.frame
            if entry is not None:
                entry.frame.unpersist()
            frame = (stored_dashboard(spark, root).select(*SERVING_COLUMNS)
                     .persist(StorageLevel.MEMORY_AND_DISK))
            self._entries[key] = _Entry(frame, now, application)
            return frame

    def invalidate(self, root: str | None = None) -> None:
        """Drop one catalog's frame (after its refresh), or all of them."""
        with self._lock:
            keys = [root.rstrip("/")] if root else list(self._entries)
            for key in keys:
                entry = self._entries.pop(key, None)
                if entry is not None:
                    entry.frame.unpersist()


CACHE = ServingCache()


def serving_frame(spark: SparkSession, root: str) -> DataFrame:
    """The nine dashboard columns the screens read, persisted and reused."""
    return CACHE.get(spark, root)


def cached_serving_frame(spark: SparkSession, root: str) -> DataFrame:
    return serving_frame(spark, root)


# -- filters -------------------------------------------------------------------
def popular_filter(search: str = "", rating_range: tuple[float, float] = (0, 100),
                   min_count: int = 0) -> Column:
    lo, hi = rating_range
    return (regex_title_match("name", search)
            & F.col("rating").between(F.lit(lo), F.lit(hi))
            & (F.col("rating_count") >= F.lit(min_count)))


def upcoming_filter(as_of: dt.date = DEFAULT_AS_OF, search: str = "",
                    hypes_range: tuple[int, int | None] = (0, None)) -> Column:
    """Games released after ``as_of`` with a matching title and hypes in
    range.  An upper bound of None means "up to the greatest hypes among
    upcoming games", which bounds nothing, so it is left out."""
    lo, hi = hypes_range
    cond = ((F.col("first_release_date") > F.lit(as_of))
            & regex_title_match("name", search)
            & (F.col("hypes") >= F.lit(lo)))
    if hi is not None:
        cond = cond & (F.col("hypes") <= F.lit(hi))
    else:
        cond = cond & F.col("hypes").isNotNull()
    return cond


# -- screens -------------------------------------------------------------------
def popular_games_of(frame: DataFrame, search: str = "",
                     rating_range: tuple[float, float] = (0, 100), min_count: int = 0,
                     sort_by: str = "rating_count", direction: str = "descending",
                     page: int = 1, rows_per_page: int = ROWS_PER_PAGE) -> DataFrame:
    order = sort_order(frame, sort_by, is_descending(direction), POPULAR_SORTS)
    kept = frame.where(popular_filter(search, rating_range, min_count))
    return paginate(kept, order, page, rows_per_page)


def upcoming_releases_of(frame: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                         search: str = "", hypes_range: tuple[int, int | None] = (0, None),
                         sort_by: str = "first_release_date", direction: str = "ascending",
                         page: int = 1, rows_per_page: int = ROWS_PER_PAGE) -> DataFrame:
    order = sort_order(frame, sort_by, is_descending(direction), UPCOMING_SORTS)
    kept = frame.where(upcoming_filter(as_of, search, hypes_range))
    return paginate(kept, order, page, rows_per_page)


def popular_games(spark: SparkSession, root: str, **params) -> DataFrame:
    """One page of the popular-games screen (defaults: all titles, rating
    0-100, any count, most rated first, page 1)."""
    return popular_games_of(serving_frame(spark, root), **params)


def upcoming_releases(spark: SparkSession, root: str, **params) -> DataFrame:
    """One page of the upcoming-releases screen (defaults: soonest first)."""
    return upcoming_releases_of(serving_frame(spark, root), **params)


def catalog_summary_of(frame: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Last update, game count, total user ratings and the highest hypes among
    upcoming games, in one aggregation."""
    return frame.agg(
        update_label(F.max("load_timestamp")).alias("last_update"),
        F.count("id").alias("games"),
        F.coalesce(F.sum("rating_count"), F.lit(0)).cast("bigint").alias("ratings"),
        F.max(F.when(F.col("first_release_date") > F.lit(as_of), F.col("hypes")))
        .alias("max_upcoming_hypes"),
    )


def catalog_summary(spark: SparkSession, root: str,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return catalog_summary_of(serving_frame(spark, root), as_of)


def result_page_count_of(frame: DataFrame, popular: dict | None = None,
                         upcoming: dict | None = None,
                         rows_per_page: int = ROWS_PER_PAGE) -> DataFrame:
    """Matches and pages of both screens, counted in one pass."""
    counts = frame.agg(
        F.count_if(popular_filter(**(popular or {}))).alias("popular"),
        F.count_if(upcoming_filter(**(upcoming or {}))).alias("upcoming"))
    stacked = counts.select(F.explode(F.array(
        F.struct(F.lit("popular").alias("view"), F.col("popular").alias("matches")),
        F.struct(F.lit("upcoming").alias("view"), F.col("upcoming").alias("matches")),
    )).alias("r")).select("r.view", F.col("r.matches").cast("bigint").alias("matches"))
    return stacked.withColumn("pages", page_count(F.col("matches"), rows_per_page))


def result_page_count(spark: SparkSession, root: str, **params) -> DataFrame:
    return result_page_count_of(serving_frame(spark, root), **params)


def game_card_labels_of(frame: DataFrame) -> DataFrame:
    """Display texts of every game card."""
    return frame.select(
        "id",
        release_label("first_release_date").alias("release_label"),
        rating_label("rating").alias("rating_label"),
        update_label("load_timestamp").alias("update_label"),
    )


def game_card_labels(spark: SparkSession, root: str) -> DataFrame:
    return game_card_labels_of(serving_frame(spark, root))


def search_titles_literal_of(frame: DataFrame, term: str = "") -> DataFrame:
    """Titles containing ``term`` as plain text, case-insensitively."""
    return frame.where(literal_title_match("name", term)).select("id", "name")


def search_titles_literal(spark: SparkSession, root: str, term: str = "") -> DataFrame:
    return search_titles_literal_of(serving_frame(spark, root), term)


def store_popularity_ranking_of(dashboard: DataFrame,
                                score: str = "store_24h_peak_players_score",
                                k: int = 100) -> DataFrame:
    """The k games with the highest chosen store score, numbered 1..k.

    The top-k runs distributed (TakeOrderedAndProject); only the k survivors
    are numbered, so the numbering window sees at most k rows.
    """
    if score not in STORE_SCORE_COLUMNS:
        raise ValueError(f"unknown store score {score!r}")
    order = [F.col("score").desc(), F.col("id").asc(), F.col("name").asc_nulls_last()]
    top = (dashboard.where(F.col(score).isNotNull())
           .select("id", "name", F.col(score).alias("score"))
           .orderBy(*order).limit(int(k)))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "id", "name", "score")


def store_popularity_ranking(spark: SparkSession, root: str,
                             score: str = "store_24h_peak_players_score",
                             k: int = 100) -> DataFrame:
    return store_popularity_ranking_of(stored_dashboard(spark, root), score, k)


# -- reference SQL (DuckDB) over views named after the landed tables -----------------
def _serving_sql() -> str:
    from ludex.plans.models import GAMES_DASHBOARD_SQL
    return (f"SELECT {', '.join(SERVING_COLUMNS)} FROM ({GAMES_DASHBOARD_SQL}) AS dashboard")


def _ties_sql(first: str) -> str:
    rest = [c for c in SERVING_COLUMNS if c not in (first, "id")]
    return ", ".join(["id ASC NULLS FIRST", *[f"{c} ASC NULLS FIRST" for c in rest]])


CACHED_SERVING_FRAME_SQL = _serving_sql()

POPULAR_GAMES_SQL = f"""
SELECT * FROM ({CACHED_SERVING_FRAME_SQL}) AS s
WHERE regexp_matches(lower(name), '') AND rating BETWEEN 0 AND 100 AND rating_count >= 0
ORDER BY rating_count DESC, {_ties_sql('rating_count')}
LIMIT 20
"""

UPCOMING_RELEASES_SQL = f"""
SELECT * FROM ({CACHED_SERVING_FRAME_SQL}) AS s
WHERE first_release_date > DATE '2026-03-03' AND regexp_matches(lower(name), '')
  AND hypes >= 0
ORDER BY first_release_date ASC, {_ties_sql('first_release_date')}
LIMIT 20
"""

CATALOG_SUMMARY_SQL = f"""
SELECT strftime(max(load_timestamp), '%Y-%m-%d %H:%M UTC') AS last_update,
  count(id) AS games, CAST(coalesce(sum(rating_count), 0) AS BIGINT) AS ratings,
  max(hypes) FILTER (WHERE first_release_date > DATE '2026-03-03') AS max_upcoming_hypes
FROM ({CACHED_SERVING_FRAME_SQL}) AS s
"""

RESULT_PAGE_COUNT_SQL = f"""
WITH s AS ({CACHED_SERVING_FRAME_SQL}),
c AS (
  SELECT 'popular' AS view, count(*) FILTER (WHERE regexp_matches(lower(name), '')
           AND rating BETWEEN 0 AND 100 AND rating_count >= 0) AS matches FROM s
  UNION ALL
  SELECT 'upcoming', count(*) FILTER (WHERE first_release_date > DATE '2026-03-03'
           AND regexp_matches(lower(name), '') AND hypes >= 0) FROM s)
SELECT view, matches, CAST(greatest(1, ceil(matches / 20)) AS BIGINT) AS pages FROM c
"""

GAME_CARD_LABELS_SQL = f"""
SELECT id, strftime(first_release_date, '%b %d, %Y') AS release_label,
  printf('%.1f', rating) AS rating_label,
  strftime(load_timestamp, '%Y-%m-%d %H:%M UTC') AS update_label
FROM ({CACHED_SERVING_FRAME_SQL}) AS s
"""

SEARCH_TITLES_LITERAL_SQL = f"""
SELECT id, name FROM ({CACHED_SERVING_FRAME_SQL}) AS s
WHERE name IS NOT NULL AND contains(lower(name), lower(''))
"""


def _ranking_sql() -> str:
    from ludex.plans.models import GAMES_DASHBOARD_SQL
    return f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, id ASC, name ASC NULLS LAST) AS INTEGER) AS rank,
  id, name, score
FROM (SELECT id, name, store_24h_peak_players_score AS score FROM ({GAMES_DASHBOARD_SQL}) AS d
      WHERE store_24h_peak_players_score IS NOT NULL) AS s
QUALIFY rank <= 100
"""


STORE_POPULARITY_RANKING_SQL = _ranking_sql()

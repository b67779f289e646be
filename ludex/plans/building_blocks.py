"""Each building block of the models, applied on its own to the catalog.

The models are compositions of small steps: parsing JSON columns, turning
epochs into dates, resolving id lists, joining lookups, pivoting, counting,
sorting and paging.  Every function here runs one of those steps over the
newest load of the catalog tables, so each step can be inspected, checked
and timed by itself; they use exactly the operators the models use.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions import (
    conditional_value,
    cover_url,
    default_if_null,
    epoch_to_date,
    epoch_to_timestamp_ntz,
    parse_id_array,
    parse_json_struct,
    rating_label,
    regex_title_match,
    release_label,
    split_first,
    update_label,
)
from ludex.operators import (
    Check,
    check_violations,
    exploded_ids,
    is_descending,
    page_count,
    paginate,
    pivot_max,
    sort_order,
)
from ludex.plans import models, serving
from ludex.plans.refresh import parse_source
from ludex.plans.widening import fetched_types, merged_type
from ludex.plans.tables import store_for
from ludex.session import run_folder
from ludex.sources import api_pages
from ludex.sources.catalog import (
    GAME_STATUSES,
    GAME_TYPES,
    GAMES,
    GENRES,
    LANDED_TABLES,
    LOAD_ID,
    POPULARITY,
    Catalog,
)

AS_OF = serving.DEFAULT_AS_OF


def _cat(spark, root) -> Catalog:
    return Catalog(spark, root)


# -- sources and sinks -------------------------------------------------------------
def select_and_expand_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the newest game rows, with the cover object expanded to
    an (id, image_id, url) struct; NULL when a game has no cover."""
    games = _cat(spark, root).newest(GAMES)
    return games.withColumn("cover", parse_json_struct("cover"))


def normalize_records(spark: SparkSession, root: str) -> DataFrame:
    """API records of every resource as rows, typed by the values they hold.

    Whole numbers are BIGINT, mixed numbers DOUBLE; nested and mixed values are
    text.  Keys that only some records carry are NULL elsewhere.
    """
    responses = _cat(spark, root).table(api_pages.RESPONSES)
    recs = api_pages.page_records(api_pages.counted_responses(responses))
    # One row for each field of the API, with its type over all resources.
    types = {r["field"]: r["type"] for r in fetched_types(responses).groupBy("field").agg(
        merged_type(F.collect_set("fetched_type")).alias("type")).collect()}
    keys = api_pages.record_keys(recs)
    schema = ", ".join(f"`{k.replace('`', '``')}` {types.get(k, 'STRING')}" for k in keys)
    return api_pages.typed_records(recs, schema, keep=["resource"])


def stamp_load_id(spark: SparkSession, root: str,
                  load_id: str = api_pages.FETCH_LOAD_ID) -> DataFrame:
    """Fetched game records stamped with the id of the load they land in."""
    return api_pages.extract_api_pages(spark, root, load_id)


def land_parquet(spark: SparkSession, root: str,
                 load_id: str = api_pages.FETCH_LOAD_ID) -> DataFrame:
    """Land the fetched games as ``<folder>/games/<load_id>/`` Parquet (the
    committer's ``_SUCCESS`` marks it finished) and read the load back."""
    from ludex.plans.refresh import land_fetch
    folders = land_fetch(_cat(spark, root).table(api_pages.RESPONSES)
                         .where(F.col("resource") == api_pages.GAMES_RESOURCE),
                         posixpath.join(run_folder(spark, "landing"), "landing"), load_id)
    return spark.read.parquet(folders[api_pages.GAMES_RESOURCE])


def scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The landed games table as stored, every load."""
    return _cat(spark, root).table(GAMES)


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Each landed table's newest load, games with their cover parsed; one
    row per table with its load and row count."""
    cat = _cat(spark, root)
    parts = []
    for table in LANDED_TABLES:
        load = cat.newest_load(table)
        df = parse_source(table, cat.rows_of(table, load))
        parts.append(df.agg(F.count("*").alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(load.id if load else None).alias("load_id"),
            "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def overwrite_table(spark: SparkSession, root: str) -> DataFrame:
    """Replace a stored table with each load of the genres table in turn, as
    daily refreshes do, and return what it holds after the newest load."""
    cat = _cat(spark, root)
    store = store_for(spark, root)
    stored = None
    for load in cat.loads(GENRES):
        stored = store.overwrite("genres_loaded", cat.rows_of(GENRES, load))
    return stored


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """A stored model read back by its name."""
    store = store_for(spark, root)
    if not store.exists("site_popularity"):
        models.site_popularity(spark, root)
    return spark.table(store.qualified("site_popularity"))


def materialize_model(spark: SparkSession, root: str) -> DataFrame:
    """Store a model as a fully rebuilt table and return the stored rows."""
    return models.store_popularity(spark, root)


# -- projections and filters ------------------------------------------------------
def project_rename(spark: SparkSession, root: str) -> DataFrame:
    return _cat(spark, root).newest(GAMES).select(
        "id", "name", F.col("parent_game").alias("parent_game_id"),
        F.col("url").alias("catalog_url"), F.col("game_type").alias("game_type_id"))


def select_except(spark: SparkSession, root: str) -> DataFrame:
    """The store scores of each game without their key column."""
    return models.store_popularity_of(_cat(spark, root)).drop("game_id")


def filter_equals(spark: SparkSession, root: str, source: int = models.SITE_SOURCE) -> DataFrame:
    return _cat(spark, root).newest(POPULARITY).where(
        F.col("external_popularity_source") == source)


def search_title(spark: SparkSession, root: str, term: str = "the") -> DataFrame:
    return serving.serving_frame(spark, root).where(regex_title_match("name", term))


def filter_range(spark: SparkSession, root: str, lo: float = 60, hi: float = 80) -> DataFrame:
    return serving.serving_frame(spark, root).where(F.col("rating").between(lo, hi))


def filter_minimum(spark: SparkSession, root: str, minimum: int = 10) -> DataFrame:
    return serving.serving_frame(spark, root).where(F.col("rating_count") >= minimum)


def filter_future(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return serving.serving_frame(spark, root).where(F.col("first_release_date") > F.lit(as_of))


# -- joins -----------------------------------------------------------------------
def unnest_ids(spark: SparkSession, root: str) -> DataFrame:
    """One row per genre id of each newest game row, with its position."""
    return (exploded_ids(_cat(spark, root).newest(GAMES), "id", "genres")
            .select(F.col("_key").alias("game_id"), F.col("_pos").alias("position"),
                    F.col("_ref").alias("genre_id")))


def inner_lookup_join(spark: SparkSession, root: str) -> DataFrame:
    """Genre ids resolved to names; unknown ids drop out."""
    cat = _cat(spark, root)
    ids = unnest_ids(spark, root)
    names = cat.lookup(GENRES).select(F.col("id").alias("genre_id"), "name")
    return ids.join(names, "genre_id", "inner")


def left_lookup_join(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    types = cat.lookup(GAME_TYPES).select(F.col("id").alias("game_type"),
                                          F.col("type").alias("game_type_name"))
    return cat.newest(GAMES).select("id", "game_type").join(types, "game_type", "left")


def left_join_default_key(spark: SparkSession, root: str) -> DataFrame:
    """Statuses looked up with a NULL status read as 0 (released)."""
    cat = _cat(spark, root)
    statuses = cat.lookup(GAME_STATUSES).select(F.col("id").alias("game_status_id"),
                                                F.col("status").alias("game_status_name"))
    return (cat.newest(GAMES)
            .select("id", default_if_null("game_status", 0).alias("game_status_id"))
            .join(statuses, "game_status_id", "left"))


def left_join_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Every newest game row with its per-game scores; missing scores NULL."""
    cat = _cat(spark, root)
    scores = models.popularity_scores_of(cat).withColumnRenamed("game_id", "id")
    return cat.newest(GAMES).select("id", "name").join(scores, "id", "left")


# -- aggregations --------------------------------------------------------------------
def pivot_max_scores(spark: SparkSession, root: str) -> DataFrame:
    return pivot_max(_cat(spark, root).newest(POPULARITY), "game_id", "popularity_type", "value",
                     [(code, f"type_{code}") for code in range(1, 11)])


def string_agg(spark: SparkSession, root: str) -> DataFrame:
    return models.genre_names_of(_cat(spark, root))


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    return _cat(spark, root).newest(GAMES).distinct()


def max_load_time(spark: SparkSession, root: str) -> DataFrame:
    return serving.serving_frame(spark, root).agg(F.max("load_timestamp").alias("last_update"))


def count_non_null(spark: SparkSession, root: str) -> DataFrame:
    return serving.serving_frame(spark, root).agg(F.count("id").alias("games"))


def sum_ratings(spark: SparkSession, root: str) -> DataFrame:
    return serving.serving_frame(spark, root).agg(
        F.coalesce(F.sum("rating_count"), F.lit(0)).cast("bigint").alias("ratings"))


def filtered_max(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return serving.serving_frame(spark, root).agg(
        F.max(F.when(F.col("first_release_date") > F.lit(as_of), F.col("hypes")))
        .alias("max_upcoming_hypes"))


def page_count_of_matches(spark: SparkSession, root: str) -> DataFrame:
    frame = serving.serving_frame(spark, root)
    return frame.agg(F.count("*").alias("matches")).select(
        "matches", page_count(F.col("matches")).alias("pages"))


# -- sorting and paging ----------------------------------------------------------------
def sort_by_choice(spark: SparkSession, root: str, column: str = "rating",
                   direction: str = "descending") -> DataFrame:
    frame = serving.serving_frame(spark, root).where(F.col(column).isNotNull())
    return frame.orderBy(*sort_order(frame, column, is_descending(direction),
                                     serving.POPULAR_SORTS))


def paginate_rows(spark: SparkSession, root: str, page: int = 2) -> DataFrame:
    frame = serving.serving_frame(spark, root).where(F.col("rating_count").isNotNull())
    return paginate(frame, sort_order(frame, "rating_count", True, serving.POPULAR_SORTS), page)


# -- scalar functions --------------------------------------------------------------------
def _games(spark, root):
    return _cat(spark, root).newest(GAMES)


def parse_json_struct_cover(spark, root):
    return _games(spark, root).select("id", parse_json_struct("cover").alias("cover"))


def parse_json_id_array_genres(spark, root):
    return _games(spark, root).select("id", parse_id_array("genres").alias("genre_ids"))


def struct_field(spark, root):
    return _games(spark, root).select(
        "id", parse_json_struct("cover").getField("image_id").alias("image_id"))


def epoch_to_date_release(spark, root):
    return _games(spark, root).select("id", epoch_to_date("first_release_date")
                                      .alias("first_release_date"))


def split_first_load(spark, root):
    return _games(spark, root).select("id", split_first(LOAD_ID).alias("load_seconds"))


def safe_cast_load(spark, root):
    return _games(spark, root).select(
        "id", split_first(LOAD_ID).try_cast("bigint").alias("load_seconds"))


def epoch_to_datetime_load(spark, root):
    return _games(spark, root).select(
        "id", epoch_to_timestamp_ntz(split_first(LOAD_ID).try_cast("bigint"))
        .alias("load_timestamp"))


def url_with_fallback(spark, root):
    return _games(spark, root).select(
        "id", cover_url(parse_json_struct("cover").getField("image_id")).alias("cover_url"))


def default_if_null_status(spark, root):
    return _games(spark, root).select("id", default_if_null("game_status", 0)
                                      .alias("game_status_id"))


def conditional_value_visits(spark, root):
    pop = _cat(spark, root).newest(POPULARITY)
    return pop.select("game_id", conditional_value(
        (F.col("external_popularity_source") == models.SITE_SOURCE)
        & (F.col("popularity_type") == 1), "value").alias("visits"))


def lowercase_titles(spark, root):
    return _games(spark, root).select("id", F.lower("name").alias("name_lower"))


def format_dates(spark, root):
    frame = serving.serving_frame(spark, root)
    return frame.select("id", release_label("first_release_date").alias("release_label"),
                        update_label("load_timestamp").alias("update_label"))


def format_rating(spark, root):
    return serving.serving_frame(spark, root).select("id", rating_label("rating")
                                                     .alias("rating_label"))


# -- data checks ---------------------------------------------------------------------
def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    dash = models.games_dashboard_of(_cat(spark, root))
    return check_violations(dash, "games_dashboard", [Check("games_dashboard", "id", "not_null"),
                                                      Check("games_dashboard", "name", "not_null")])


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    dash = models.games_dashboard_of(_cat(spark, root))
    return check_violations(dash, "games_dashboard", [Check("games_dashboard", "id", "unique")])


# -- reference SQL (DuckDB) over views named after the landed tables -----------------
def _newest_sql(table: str) -> str:
    return (f"(SELECT * FROM {table} WHERE TRY_CAST(_dlt_load_id AS DECIMAL(38,18)) = "
            f"(SELECT max(TRY_CAST(_dlt_load_id AS DECIMAL(38,18))) FROM {table}))")


SCAN_PARQUET_SQL = "SELECT * FROM games"

PROJECT_RENAME_SQL = f"""
SELECT id, name, parent_game AS parent_game_id, url AS catalog_url, game_type AS game_type_id
FROM {_newest_sql('games')}
"""

FILTER_EQUALS_SQL = f"SELECT * FROM {_newest_sql('popularity_primitives')} " \
                    f"WHERE external_popularity_source = 121"

DISTINCT_ROWS_SQL = f"SELECT DISTINCT * FROM {_newest_sql('games')}"

UNNEST_IDS_SQL = f"""
SELECT id AS game_id, CAST(unnest(range(len(arr))) AS INTEGER) AS position,
  CAST(unnest(arr) AS BIGINT) AS genre_id
FROM (SELECT id, CASE WHEN json_valid(genres) THEN from_json(genres, '["VARCHAR"]') END AS arr
      FROM {_newest_sql('games')})
"""

LEFT_JOIN_DEFAULT_KEY_SQL = f"""
SELECT coalesce(g.game_status, 0) AS game_status_id, g.id, s.status AS game_status_name
FROM {_newest_sql('games')} g
LEFT JOIN {_newest_sql('game_statuses')} s ON s.id = coalesce(g.game_status, 0)
"""

EPOCH_TO_DATE_RELEASE_SQL = f"""
SELECT id, DATE '1970-01-01' + CAST(floor(first_release_date / 86400) AS INTEGER)
  AS first_release_date
FROM {_newest_sql('games')}
"""


def _serving_sql() -> str:
    return serving.CACHED_SERVING_FRAME_SQL


LEFT_LOOKUP_JOIN_SQL = f"""
SELECT g.game_type, g.id, t.type AS game_type_name
FROM {_newest_sql('games')} g LEFT JOIN {_newest_sql('game_types')} t ON t.id = g.game_type
"""

INNER_LOOKUP_JOIN_SQL = f"""
SELECT u.genre_id, u.game_id, u.position, m.name
FROM ({UNNEST_IDS_SQL}) u JOIN {_newest_sql('genres')} m ON m.id = u.genre_id
"""

STRING_AGG_SQL = models.GENRE_NAMES_SQL

SPLIT_FIRST_LOAD_SQL = f"""
SELECT id, split_part(_dlt_load_id, '.', 1) AS load_seconds FROM {_newest_sql('games')}
"""

SAFE_CAST_LOAD_SQL = f"""
SELECT id, TRY_CAST(split_part(_dlt_load_id, '.', 1) AS BIGINT) AS load_seconds
FROM {_newest_sql('games')}
"""

DEFAULT_IF_NULL_STATUS_SQL = f"""
SELECT id, coalesce(game_status, 0) AS game_status_id FROM {_newest_sql('games')}
"""

LOWERCASE_TITLES_SQL = f"SELECT id, lower(name) AS name_lower FROM {_newest_sql('games')}"

MAX_LOAD_TIME_SQL = f"SELECT max(load_timestamp) AS last_update FROM ({_serving_sql()}) s"

COUNT_NON_NULL_SQL = f"SELECT count(id) AS games FROM ({_serving_sql()}) s"

SUM_RATINGS_SQL = (f"SELECT CAST(coalesce(sum(rating_count), 0) AS BIGINT) AS ratings "
                   f"FROM ({_serving_sql()}) s")

FILTERED_MAX_SQL = (f"SELECT max(hypes) FILTER (WHERE first_release_date > DATE '2026-03-03') "
                    f"AS max_upcoming_hypes FROM ({_serving_sql()}) s")

STAMP_LOAD_ID_SQL = api_pages.EXTRACT_API_PAGES_SQL
LAND_PARQUET_SQL = api_pages.EXTRACT_API_PAGES_SQL
SCAN_TABLE_SQL = models.SITE_POPULARITY_SQL
MATERIALIZE_MODEL_SQL = models.STORE_POPULARITY_SQL
OVERWRITE_TABLE_SQL = f"SELECT * FROM {_newest_sql('genres')}"
SELECT_EXCEPT_SQL = f"SELECT * EXCLUDE (game_id) FROM ({models.STORE_POPULARITY_SQL}) s"
SEARCH_TITLE_SQL = f"SELECT * FROM ({_serving_sql()}) s WHERE regexp_matches(lower(name), 'the')"
FILTER_RANGE_SQL = f"SELECT * FROM ({_serving_sql()}) s WHERE rating BETWEEN 60 AND 80"
FILTER_MINIMUM_SQL = f"SELECT * FROM ({_serving_sql()}) s WHERE rating_count >= 10"
FILTER_FUTURE_SQL = (f"SELECT * FROM ({_serving_sql()}) s "
                     f"WHERE first_release_date > DATE '2026-03-03'")
STRUCT_FIELD_SQL = f"""
SELECT id, CASE WHEN json_valid(cover) THEN json_extract_string(cover, '$.image_id') END
  AS image_id
FROM {_newest_sql('games')}
"""
URL_WITH_FALLBACK_SQL = f"""
SELECT id, coalesce('{models.COVER_URL_PREFIX}' || (CASE WHEN json_valid(cover)
         THEN json_extract_string(cover, '$.image_id') END) || '.jpg',
       '{models.COVER_PLACEHOLDER_URL}') AS cover_url
FROM {_newest_sql('games')}
"""
FORMAT_RATING_SQL = f"SELECT id, printf('%.1f', rating) AS rating_label FROM ({_serving_sql()}) s"
FORMAT_DATES_SQL = f"""
SELECT id, strftime(first_release_date, '%b %d, %Y') AS release_label,
  strftime(load_timestamp, '%Y-%m-%d %H:%M UTC') AS update_label
FROM ({_serving_sql()}) s
"""
EPOCH_TO_DATETIME_LOAD_SQL = f"""
SELECT id, make_timestamp(TRY_CAST(split_part(_dlt_load_id, '.', 1) AS BIGINT) * 1000000)
  AS load_timestamp
FROM {_newest_sql('games')}
"""
CONDITIONAL_VALUE_VISITS_SQL = f"""
SELECT game_id, CASE WHEN external_popularity_source = 121 AND popularity_type = 1 THEN value END
  AS visits
FROM {_newest_sql('popularity_primitives')}
"""

"""The catalog models: two popularity pivots, label lists and the dashboard.

``site_popularity`` and ``store_popularity`` pivot the long popularity table
into fixed score columns per game; ``genre_names`` and ``platform_names``
turn the embedded id lists of each game into label text; ``games_dashboard``
joins all of it with the type and status lookups into one wide table of 31
columns.  Each model reads the newest load of its tables.

Functions ending in ``_of`` take a :class:`~ludex.sources.Catalog` and return
a lazy DataFrame; the functions named after a model take ``(spark, root)``,
store the model as a fully rebuilt table and return it.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions import (
    COVER_PLACEHOLDER_URL,
    COVER_URL_PREFIX,
    cover_url,
    epoch_to_date,
    load_timestamp,
    parse_json_struct,
)
from ludex.operators import LabelList, pivot_max, pivot_max_columns, resolve_labels
from ludex.plans.tables import TableStore, store_for
from ludex.sources.catalog import (
    GAME_STATUSES,
    GAME_TYPES,
    GAMES,
    GENRES,
    PLATFORMS,
    POPULARITY,
    Catalog,
    load_number,
)

DASHBOARD_SOURCES = (GAMES, POPULARITY, GENRES, PLATFORMS, GAME_TYPES, GAME_STATUSES)

# Popularity source ids and the metric codes each pivot keeps, in output order.
SITE_SOURCE = 121
SITE_SCORES = [
    (1, "site_visits_score"),
    (2, "site_playing_score"),
    (3, "site_want_to_play_score"),
    (4, "site_played_score"),
]
STORE_SOURCE = 1
STORE_SCORES = [
    (10, "store_most_wishlisted_upcoming_score"),
    (9, "store_global_top_sellers_score"),
    (8, "store_total_reviews_score"),
    (7, "store_negative_reviews_score"),
    (6, "store_positive_reviews_score"),
    (5, "store_24h_peak_players_score"),
]
STORE_SCORE_COLUMNS = [name for _, name in STORE_SCORES]
SITE_SCORE_COLUMNS = [name for _, name in SITE_SCORES]

DASHBOARD_COLUMNS = [
    "id", "name", "first_release_date", "created_at", "load_timestamp", "cover_url",
    "parent_game_id", "catalog_url", "game_type_id", "game_type_name",
    "game_status_id", "game_status_name", "genre_names", "platform_names", "hypes",
    "rating", "rating_count", "total_rating", "total_rating_count",
    "aggregated_rating", "aggregated_rating_count",
    *STORE_SCORE_COLUMNS, *SITE_SCORE_COLUMNS,
]

# Documented descriptions attached to the stored models.
MODEL_DESCRIPTIONS = {
    "games_dashboard": "One row per distinct game record of the newest load, with "
                       "its labels, lookups, cover link, load time and popularity scores.",
    "site_popularity": "Catalog-site popularity scores per game, the greatest value "
                       "of each metric in the newest load.",
    "store_popularity": "Store popularity scores per game, the greatest value of "
                        "each metric in the newest load.",
}
COLUMN_DESCRIPTIONS = {
    "games_dashboard": {
        "id": "Catalog id of the game.",
        "name": "Title of the game.",
        "first_release_date": "UTC date of the first release.",
        "created_at": "Epoch seconds at which the game entered the catalog.",
        "load_timestamp": "UTC time of the load the row comes from.",
        "cover_url": "Link to the cover image, or a placeholder image.",
        "parent_game_id": "Main game of a DLC, expansion or bundle.",
        "catalog_url": "Link to the game's catalog page.",
        "game_type_id": "Code of the game's type.",
        "game_type_name": "Name of the game's type.",
        "game_status_id": "Code of the release status; 0 (released) when unset.",
        "game_status_name": "Name of the release status.",
        "genre_names": "Names of the game's genres, in list order.",
        "platform_names": "Names of the game's platforms, in list order.",
        "hypes": "Follows before release.",
        "rating": "Average user rating, 0 to 100.",
        "rating_count": "Number of user ratings.",
        "total_rating": "Average of user and critic ratings.",
        "total_rating_count": "Number of user and critic ratings.",
        "aggregated_rating": "Average critic rating.",
        "aggregated_rating_count": "Number of critic ratings.",
        "store_most_wishlisted_upcoming_score": "Store score: most wishlisted upcoming.",
        "store_global_top_sellers_score": "Store score: global top sellers.",
        "store_total_reviews_score": "Store score: total reviews.",
        "store_negative_reviews_score": "Store score: negative reviews.",
        "store_positive_reviews_score": "Store score: positive reviews.",
        "store_24h_peak_players_score": "Store score: peak players over 24 hours.",
        "site_visits_score": "Catalog-site score: page visits.",
        "site_playing_score": "Catalog-site score: additions to 'playing' lists.",
        "site_want_to_play_score": "Catalog-site score: additions to 'want to play' lists.",
        "site_played_score": "Catalog-site score: additions to 'played' lists.",
    },
    "site_popularity": {
        "game_id": "Catalog id of the game.",
        **{name: f"Greatest catalog-site {name[5:-6].replace('_', ' ')} score."
           for name in SITE_SCORE_COLUMNS},
    },
    "store_popularity": {
        "game_id": "Catalog id of the game.",
        **{name: f"Greatest store {name[6:-6].replace('_', ' ')} score."
           for name in STORE_SCORE_COLUMNS},
    },
}


# -- popularity pivots --------------------------------------------------------
def _popularity_pivot(cat: Catalog, source: int, scores) -> DataFrame:
    rows = cat.newest(POPULARITY).where(F.col("external_popularity_source") == source)
    return pivot_max(rows, "game_id", "popularity_type", "value", scores)


def site_popularity_of(cat: Catalog) -> DataFrame:
    """Four catalog-site scores per game (source 121, codes 1-4)."""
    return _popularity_pivot(cat, SITE_SOURCE, SITE_SCORES)


def store_popularity_of(cat: Catalog) -> DataFrame:
    """Six store scores per game (source 1, codes 10 down to 5)."""
    return _popularity_pivot(cat, STORE_SOURCE, STORE_SCORES)


def popularity_scores_of(cat: Catalog) -> DataFrame:
    """Both pivots in one pass over the popularity table: one scan, one
    shuffle, ten score columns per game (used by the dashboard)."""
    src = F.col("external_popularity_source")
    rows = cat.newest(POPULARITY).where(src.isin(STORE_SOURCE, SITE_SOURCE))
    return rows.groupBy("game_id").agg(
        *pivot_max_columns("popularity_type", "value", STORE_SCORES, src == STORE_SOURCE),
        *pivot_max_columns("popularity_type", "value", SITE_SCORES, src == SITE_SOURCE),
    )


# -- label lists ---------------------------------------------------------------
def _label_lists(cat: Catalog, genres: bool = True, platforms: bool = True):
    lists = []
    if genres:
        lists.append(LabelList("genres", cat.lookup(GENRES), "name", "genre_names"))
    if platforms:
        lists.append(LabelList("platforms", cat.lookup(PLATFORMS), "name", "platform_names"))
    return lists


def _small(cat: Catalog, *lookups: str) -> bool:
    return all(cat.lookup_is_small(t) for t in lookups)


def genre_names_of(cat: Catalog) -> DataFrame:
    cat.prefetch(GAMES, GENRES)
    return resolve_labels(cat.newest(GAMES), "id", _label_lists(cat, platforms=False),
                          key_alias="game_id", broadcast_lookups=_small(cat, GENRES))


def platform_names_of(cat: Catalog) -> DataFrame:
    cat.prefetch(GAMES, PLATFORMS)
    return resolve_labels(cat.newest(GAMES), "id", _label_lists(cat, genres=False),
                          key_alias="game_id", broadcast_lookups=_small(cat, PLATFORMS))


# -- dashboard ----------------------------------------------------------------
def games_dashboard_of(cat: Catalog, cover_prefix: str = COVER_URL_PREFIX,
                       cover_placeholder: str = COVER_PLACEHOLDER_URL) -> DataFrame:
    """The 31-column dashboard over the newest load of each table.

    One row per distinct combination of all columns: identical game rows
    collapse, differing rows that share an id both stay.  Labels and scores
    are aggregated per game before they are joined, each side is already
    partitioned by game id, and the final DISTINCT reuses that partitioning.
    """
    cat.prefetch(*DASHBOARD_SOURCES)
    games = cat.newest(GAMES)
    types = cat.lookup(GAME_TYPES).select(F.col("id").alias("_type_id"),
                                          F.col("type").alias("game_type_name"))
    statuses = cat.lookup(GAME_STATUSES).select(F.col("id").alias("_status_id"),
                                                F.col("status").alias("game_status_name"))
    labels = resolve_labels(games, "id", _label_lists(cat), key_alias="_label_game",
                            broadcast_lookups=_small(cat, GENRES, PLATFORMS))
    scores = popularity_scores_of(cat).withColumnRenamed("game_id", "_score_game")

    base = games.select(
        "id", "name",
        epoch_to_date("first_release_date").alias("first_release_date"),
        "created_at",
        load_timestamp("_dlt_load_id").alias("load_timestamp"),
        cover_url(parse_json_struct("cover").getField("image_id"),
                  cover_prefix, cover_placeholder).alias("cover_url"),
        F.col("parent_game").alias("parent_game_id"),
        F.col("url").alias("catalog_url"),
        F.col("game_type").alias("game_type_id"),
        F.coalesce(F.col("game_status"), F.lit(0).cast("bigint")).alias("game_status_id"),
        "hypes", "rating", "rating_count", "total_rating", "total_rating_count",
        "aggregated_rating", "aggregated_rating_count",
    )
    joined = (base
              .join(types, base["game_type_id"] == types["_type_id"], "left")
              .join(statuses, base["game_status_id"] == statuses["_status_id"], "left")
              .join(scores, base["id"] == scores["_score_game"], "left")
              .join(labels, base["id"] == labels["_label_game"], "left"))
    return joined.select(*DASHBOARD_COLUMNS).distinct()


# -- stored models -------------------------------------------------------------
def _store_model(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    return store.overwrite(name, df, MODEL_DESCRIPTIONS.get(name),
                           COLUMN_DESCRIPTIONS.get(name))


def site_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the catalog-site popularity pivot."""
    cat = Catalog(spark, root)
    return _store_model(store_for(spark, root), "site_popularity", site_popularity_of(cat))


def store_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the store popularity pivot."""
    cat = Catalog(spark, root)
    return _store_model(store_for(spark, root), "store_popularity", store_popularity_of(cat))


def genre_names(spark: SparkSession, root: str) -> DataFrame:
    """Genre label text per game id."""
    return genre_names_of(Catalog(spark, root))


def platform_names(spark: SparkSession, root: str) -> DataFrame:
    """Platform label text per game id."""
    return platform_names_of(Catalog(spark, root))


def games_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild, describe and store the dashboard; return the stored table.

    The screens' cached frame of this catalog is dropped, so their next read
    sees the rebuilt table.
    """
    from ludex.plans import serving

    cat = Catalog(spark, root)
    stored = store_for(spark, root).overwrite(
        "games_dashboard", games_dashboard_of(cat), MODEL_DESCRIPTIONS["games_dashboard"],
        COLUMN_DESCRIPTIONS["games_dashboard"], source_loads=newest_loads(cat))
    serving.CACHE.invalidate(root)
    return stored


def newest_loads(cat: Catalog) -> dict[str, str]:
    """The newest load of each table that the dashboard reads."""
    cat.prefetch(*DASHBOARD_SOURCES)
    return {t: load.id for t in DASHBOARD_SOURCES if (load := cat.newest_load(t))}


def stored_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The stored dashboard of a catalog.

    It is built first if it is not stored yet, or if a table that it reads has a
    newer load than the one it was built from.
    """
    store = store_for(spark, root)
    if store.exists("games_dashboard"):
        used = store.source_loads("games_dashboard")
        landed = newest_loads(Catalog(spark, root))
        if all(t in used and load_number(used[t]) >= load_number(load)
               for t, load in landed.items()):
            return store.read("games_dashboard")
    return games_dashboard(spark, root)


def dashboard_backfill(spark: SparkSession, root: str,
                       load_ids: Collection[str] | None = None) -> DataFrame:
    """The dashboard as it stood after each games load, or after ``load_ids`` only.

    Each load is one partition of the stored table ``games_dashboard_by_load``;
    rebuilding one leaves the others unwritten.  Returns all stored dashboards.
    """
    cat, store = Catalog(spark, root), store_for(spark, root)
    cat.prefetch(*DASHBOARD_SOURCES)
    for load in cat.loads(GAMES):
        if load_ids is None or not set(load.ids).isdisjoint(load_ids):
            store.replace_partition("games_dashboard_by_load", games_dashboard_of(cat.as_of(load)),
                                    "load_id", load.id)
    return store.read("games_dashboard_by_load").select("load_id", *DASHBOARD_COLUMNS)


# -- reference SQL (DuckDB) over views named after the landed tables -----------
NEWEST_LOAD_SQL = ("TRY_CAST({t}._dlt_load_id AS DECIMAL(38,18)) = "
                   "(SELECT max(TRY_CAST(_dlt_load_id AS DECIMAL(38,18))) FROM {t})")

SITE_POPULARITY_SQL = f"""
SELECT game_id,
  max(CASE WHEN popularity_type = 1 THEN value END) AS site_visits_score,
  max(CASE WHEN popularity_type = 2 THEN value END) AS site_playing_score,
  max(CASE WHEN popularity_type = 3 THEN value END) AS site_want_to_play_score,
  max(CASE WHEN popularity_type = 4 THEN value END) AS site_played_score
FROM popularity_primitives
WHERE external_popularity_source = 121 AND {NEWEST_LOAD_SQL.format(t='popularity_primitives')}
GROUP BY game_id
"""

STORE_POPULARITY_SQL = f"""
SELECT game_id,
  max(CASE WHEN popularity_type = 10 THEN value END) AS store_most_wishlisted_upcoming_score,
  max(CASE WHEN popularity_type = 9 THEN value END) AS store_global_top_sellers_score,
  max(CASE WHEN popularity_type = 8 THEN value END) AS store_total_reviews_score,
  max(CASE WHEN popularity_type = 7 THEN value END) AS store_negative_reviews_score,
  max(CASE WHEN popularity_type = 6 THEN value END) AS store_positive_reviews_score,
  max(CASE WHEN popularity_type = 5 THEN value END) AS store_24h_peak_players_score
FROM popularity_primitives
WHERE external_popularity_source = 1 AND {NEWEST_LOAD_SQL.format(t='popularity_primitives')}
GROUP BY game_id
"""


def _label_sql(column: str, lookup: str, output: str) -> str:
    return f"""
SELECT e.id AS game_id, string_agg(m.name, ', ' ORDER BY e.pos, m.name) AS {output}
FROM (
  SELECT id, unnest(range(len(arr))) AS pos, CAST(unnest(arr) AS BIGINT) AS ref
  FROM (SELECT id, CASE WHEN json_valid({column}) THEN from_json({column}, '["VARCHAR"]') END AS arr
        FROM games WHERE {NEWEST_LOAD_SQL.format(t='games')})
) e
JOIN (SELECT * FROM {lookup} WHERE {NEWEST_LOAD_SQL.format(t=lookup)}) m ON e.ref = m.id
GROUP BY e.id
"""


GENRE_NAMES_SQL = _label_sql("genres", "genres", "genre_names")
PLATFORM_NAMES_SQL = _label_sql("platforms", "platforms", "platform_names")

GAMES_DASHBOARD_SQL = f"""
WITH g AS (SELECT * FROM games WHERE {NEWEST_LOAD_SQL.format(t='games')}),
gt AS (SELECT * FROM game_types WHERE {NEWEST_LOAD_SQL.format(t='game_types')}),
gs AS (SELECT * FROM game_statuses WHERE {NEWEST_LOAD_SQL.format(t='game_statuses')}),
gn AS ({GENRE_NAMES_SQL}),
pn AS ({PLATFORM_NAMES_SQL}),
st AS ({STORE_POPULARITY_SQL}),
si AS ({SITE_POPULARITY_SQL})
SELECT DISTINCT g.id, g.name,
  DATE '1970-01-01' + CAST(floor(g.first_release_date / 86400) AS INTEGER) AS first_release_date,
  g.created_at,
  make_timestamp(TRY_CAST(split_part(g._dlt_load_id, '.', 1) AS BIGINT) * 1000000) AS load_timestamp,
  coalesce('{COVER_URL_PREFIX}' || (CASE WHEN json_valid(g.cover)
             THEN json_extract_string(g.cover, '$.image_id') END) || '.jpg',
           '{COVER_PLACEHOLDER_URL}') AS cover_url,
  g.parent_game AS parent_game_id, g.url AS catalog_url,
  g.game_type AS game_type_id, gt.type AS game_type_name,
  coalesce(g.game_status, 0) AS game_status_id, gs.status AS game_status_name,
  gn.genre_names, pn.platform_names, g.hypes, g.rating, g.rating_count, g.total_rating,
  g.total_rating_count, g.aggregated_rating, g.aggregated_rating_count,
  st.store_most_wishlisted_upcoming_score, st.store_global_top_sellers_score,
  st.store_total_reviews_score, st.store_negative_reviews_score,
  st.store_positive_reviews_score, st.store_24h_peak_players_score,
  si.site_visits_score, si.site_playing_score, si.site_want_to_play_score, si.site_played_score
FROM g
LEFT JOIN gt ON g.game_type = gt.id
LEFT JOIN gs ON coalesce(g.game_status, 0) = gs.id
LEFT JOIN st ON g.id = st.game_id
LEFT JOIN si ON g.id = si.game_id
LEFT JOIN gn ON g.id = gn.game_id
LEFT JOIN pn ON g.id = pn.game_id
"""

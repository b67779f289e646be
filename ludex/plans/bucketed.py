"""Source tables stored by game, so that joining them moves no rows.

Games and their popularity values are kept in the same number of buckets by game
id, sorted within each.  Grouping or joining them by game then reads matching
buckets side by side.  Repeated measurements are folded to their greatest value
before they are stored, so a game with very many of them makes no large bucket.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import pivot_max_columns
from ludex.plans.models import SITE_SCORES, SITE_SOURCE, STORE_SCORES, STORE_SOURCE
from ludex.plans.tables import SOURCE_LOAD, TableStore, store_for
from ludex.sources.catalog import GAMES, POPULARITY, Catalog

#: For large catalogs, about the bytes of the larger table / 256 MB.
BUCKETS = 16


def store_in_buckets(store: TableStore, name: str, rows: DataFrame, key: str, load_id: str,
                     buckets: int = BUCKETS) -> None:
    """Replace a stored table by ``rows``, one sorted file for each bucket of ``key``."""
    (rows.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(key)
     .option("path", posixpath.join(store.location, name, uuid.uuid4().hex[:12]))
     .saveAsTable(store.qualified(name)))
    store.spark.sql(f"ALTER TABLE {store.qualified(name)} SET TBLPROPERTIES "
                    f"('{SOURCE_LOAD}{name}' = '{load_id}')")


def tables_by_game(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The newest games and their popularity values, both stored by game id.

    A table is written anew once it has a newer load.
    """
    cat, store = Catalog(spark, root).prefetch(GAMES, POPULARITY), store_for(spark, root)
    values = cat.newest(POPULARITY).groupBy(
        "game_id", "external_popularity_source", "popularity_type").agg(F.max("value").alias("value"))
    for name, table, rows, key in (("games_by_id", GAMES, cat.newest(GAMES), "id"),
                                   ("popularity_by_game", POPULARITY, values, "game_id")):
        load = cat.newest_load(table)
        load_id = load.id if load else ""
        if not store.exists(name) or store.source_loads(name) != {name: load_id}:
            store_in_buckets(store, name, rows, key, load_id)
    return store.read("games_by_id"), store.read("popularity_by_game")


def game_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the newest games load with the game's ten scores."""
    games, values = tables_by_game(spark, root)
    source = F.col("external_popularity_source")
    scores = values.groupBy("game_id").agg(
        *pivot_max_columns("popularity_type", "value", STORE_SCORES, source == STORE_SOURCE),
        *pivot_max_columns("popularity_type", "value", SITE_SCORES, source == SITE_SOURCE))
    return games.select("id", "name").join(
        scores.withColumnRenamed("game_id", "id").hint("merge"), "id", "left")


# -- reference SQL (DuckDB) over views named after the landed tables -----------------
def _game_scores_sql() -> str:
    from ludex.plans.models import NEWEST_LOAD_SQL, SITE_POPULARITY_SQL, STORE_POPULARITY_SQL
    columns = ", ".join(name for _, name in [*STORE_SCORES, *SITE_SCORES])
    return f"""
SELECT g.id, g.name, {columns} FROM games AS g
LEFT JOIN ({STORE_POPULARITY_SQL}) AS a ON a.game_id = g.id
LEFT JOIN ({SITE_POPULARITY_SQL}) AS b ON b.game_id = g.id
WHERE {NEWEST_LOAD_SQL.format(t='g').replace('FROM g)', 'FROM games)')}
"""


GAME_SCORES_SQL = _game_scores_sql()

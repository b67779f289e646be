"""Parent chains of games: top-level game, depth, loops and family sizes.

Each current game points to its parent game when the parent is a current
game too.  Roots are found by pointer jumping: every game keeps a pointer and
the number of links it stands for; one self-join per round replaces the
pointer by the pointer's pointer, doubling the distance covered.  After
``ceil(log2(n)) + 1`` rounds every chain without a loop has reached its
root, so a pointer that is still not a root means the chain loops.  Each
round is checkpointed to the shared folder, which keeps the lineage short and
lets a lost executor cost one round at most.  A root with very many
descendants is a skewed join key; adaptive execution splits it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.plans.summaries import current_games
from ludex.session import shared_dir
from ludex.sources.catalog import GAME_TYPES, Catalog


def resolve_roots(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Roots of ``edges`` (``id``, ``parent``: NULL or an id of ``edges``).

    Returns ``id``, ``root_id``, ``depth``, ``in_cycle``; root and depth are
    NULL for games in or leading into a loop.
    """
    spark = edges.sparkSession
    shared_dir(spark)  # makes sure the checkpoint folder is set
    nodes = edges.select("id", "parent").persist()
    n = nodes.count()
    rounds = max_rounds if max_rounds is not None else math.ceil(math.log2(n + 1)) + 1
    state = nodes.select(
        "id",
        F.coalesce("parent", "id").alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).cast("bigint").alias("d"),
        F.col("parent").isNull().alias("root"))
    roots = nodes.where(F.col("parent").isNull()).select(F.col("id").alias("ptr"),
                                                         F.lit(True).alias("ptr_root"))
    state = state.join(roots, "ptr", "left").select(
        "id", "ptr", "d", F.coalesce("ptr_root", F.lit(False)).alias("ptr_root")).checkpoint()
    nodes.unpersist()
    for _ in range(rounds):
        pending = state.where(~F.col("ptr_root") & (F.col("d") <= n)).limit(1).count()
        if pending == 0:
            break
        hop = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("ptr2"),
                           F.col("d").alias("d2"), F.col("ptr_root").alias("ptr_root2"))
        state = (state.join(hop, "ptr", "left")
                 .select("id",
                         F.when(F.col("ptr_root"), F.col("ptr")).otherwise(F.col("ptr2"))
                         .alias("ptr"),
                         F.when(F.col("ptr_root"), F.col("d"))
                         .otherwise(F.col("d") + F.col("d2")).alias("d"),
                         F.when(F.col("ptr_root"), F.lit(True))
                         .otherwise(F.col("ptr_root2")).alias("ptr_root"))
                 .checkpoint())
    return state.select(
        "id",
        F.when(F.col("ptr_root"), F.col("ptr")).alias("root_id"),
        F.when(F.col("ptr_root"), F.col("d")).cast("int").alias("depth"),
        (~F.col("ptr_root")).alias("in_cycle"))


def parent_edges(cat: Catalog) -> DataFrame:
    """Current games with their usable parent (a current game) or NULL."""
    games = current_games(cat).select("id", "parent_game", "game_type")
    ids = games.select(F.col("id").alias("parent_game"), F.lit(True).alias("_known"))
    return (games.join(ids, "parent_game", "left")
            .select("id", F.when(F.col("_known"), F.col("parent_game")).alias("parent"),
                    "game_type"))


def parent_game_root_of(cat: Catalog) -> DataFrame:
    roots = resolve_roots(parent_edges(cat))
    below = (roots.where(F.col("root_id").isNotNull() & (F.col("root_id") != F.col("id")))
             .groupBy("root_id").agg(F.count("*").alias("descendants")))
    return (roots.join(below.withColumnRenamed("root_id", "id"), "id", "left")
            .select("id", "root_id", "depth", "in_cycle",
                    F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants")))


def game_family_sizes_of(cat: Catalog) -> DataFrame:
    edges = parent_edges(cat)
    roots = resolve_roots(edges)
    types = cat.lookup(GAME_TYPES).select(F.col("id").alias("game_type"),
                                          F.col("type").alias("_type_name"))
    members = (roots.where(F.col("root_id").isNotNull() & (F.col("root_id") != F.col("id")))
               .join(edges.select("id", "game_type"), "id")
               .join(types, "game_type", "left")
               .withColumn("_type_name", F.coalesce("_type_name", F.lit("unknown"))))
    per_type = members.groupBy("root_id", "_type_name").agg(
        F.count("*").cast("bigint").alias("_n"), F.max("depth").alias("_depth"))
    # One entry per type name of the root's family: bounded by the number of types.
    return per_type.groupBy("root_id").agg(
        F.sum("_n").cast("bigint").alias("family_size"),
        F.max("_depth").cast("int").alias("max_depth"),
        F.map_from_entries(F.collect_list(F.struct("_type_name", "_n"))).alias("by_type"))


def parent_game_root(spark: SparkSession, root: str) -> DataFrame:
    return parent_game_root_of(Catalog(spark, root))


def game_family_sizes(spark: SparkSession, root: str) -> DataFrame:
    return game_family_sizes_of(Catalog(spark, root))


# -- reference SQL (DuckDB): every chain walked step by step, for tests ----------------
def _parent_game_root_sql() -> str:
    from ludex.plans.summaries import CURRENT_GAMES_SQL
    return f"""
WITH RECURSIVE cur AS ({CURRENT_GAMES_SQL}),
e AS (SELECT c.id, CASE WHEN c.parent_game IN (SELECT id FROM cur) THEN c.parent_game END
               AS parent FROM cur c),
walk(start, node, depth, path) AS (
  SELECT id, id, 0, [id] FROM e
  UNION ALL
  SELECT w.start, e.parent, w.depth + 1, list_append(w.path, e.parent)
  FROM walk w JOIN e ON e.id = w.node
  WHERE e.parent IS NOT NULL AND NOT list_contains(w.path, e.parent)),
last AS (SELECT start, arg_max(node, depth) AS node, max(depth) AS depth FROM walk GROUP BY start),
r AS (SELECT l.start AS id, CASE WHEN e.parent IS NULL THEN l.node END AS root_id,
        CASE WHEN e.parent IS NULL THEN CAST(l.depth AS INTEGER) END AS depth,
        e.parent IS NOT NULL AS in_cycle
      FROM last l JOIN e ON e.id = l.node)
SELECT r.id, r.root_id, r.depth, r.in_cycle,
  (SELECT count(*) FROM r AS o WHERE o.root_id = r.id AND o.id <> r.id) AS descendants
FROM r
"""


PARENT_GAME_ROOT_SQL = _parent_game_root_sql()

"""How many records two loads share, estimated from small stored summaries.

Every load of a table has one theta sketch of its ids.  Sketches can be
intersected and subtracted, so any two loads are compared without reading them
again; a new load is read once, for its own sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions import load_key
from ludex.plans.tables import TableStore, run_concurrently, store_for
from ludex.sources.catalog import LANDED_TABLES, LOAD_ID, Catalog

#: A sketch keeps up to 2**15 hashes (256 KB): exact below that many ids, and
#: above it with a standard error of about 0.6 % of the ids in both loads.
SKETCH_SIZE = 15
SKETCHES = "load_sketches"
SCHEMA = "load_id STRING, sketch BINARY, table_name STRING"


def load_sketches(store: TableStore, cat: Catalog, tables: tuple[str, ...] = LANDED_TABLES) -> DataFrame:
    """One stored sketch for each table and load; only loads without one are read."""
    known: dict[str, list[str]] = {t: [] for t in tables}
    if store.exists(SKETCHES):
        for row in store.read(SKETCHES).select("table_name", "load_id").collect():
            known.setdefault(row["table_name"], []).append(row["load_id"])

    def add(table: str) -> None:
        rows = cat.table(table).where(F.col(LOAD_ID).isNotNull())
        new = [r[LOAD_ID] for r in rows.select(LOAD_ID).distinct().collect()
               if r[LOAD_ID] not in known[table]]
        if not new:
            return
        sketches = (rows.where(F.col(LOAD_ID).isin(new)).groupBy(F.col(LOAD_ID).alias("load_id"))
                    .agg(F.theta_sketch_agg("id", SKETCH_SIZE).alias("sketch")))
        if known[table]:
            sketches = sketches.unionByName(store.read(SKETCHES).where(
                F.col("table_name") == table).select("load_id", "sketch"))
        store.replace_partition(SKETCHES, sketches, "table_name", table)

    first, *others = tables
    add(first)  # makes the stored table, if need be
    run_concurrently({t: (lambda t=t: add(t)) for t in others})
    return store.read(SKETCHES)


def load_overlap(sketches: DataFrame) -> DataFrame:
    """Kept, new and lost ids of every two loads of a table, older one first."""
    order = F.struct(load_key("load_id"), "load_id")
    loads = sketches.select("table_name", "load_id", "sketch", order.alias("at"))
    older, newer = loads.alias("o"), loads.alias("n")
    pairs = older.join(newer, F.expr("o.table_name = n.table_name AND o.at < n.at"))

    def ids(sketch) -> F.Column:
        return F.theta_sketch_estimate(sketch).cast("double")
    return pairs.select(
        "o.table_name", F.col("o.load_id").alias("older_load"), F.col("n.load_id").alias("newer_load"),
        ids(F.theta_intersection("o.sketch", "n.sketch")).alias("kept_ids"),
        ids(F.theta_difference("n.sketch", "o.sketch")).alias("new_ids"),
        ids(F.theta_difference("o.sketch", "n.sketch")).alias("lost_ids"))


def load_overlap_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Compare any two loads of each landed table by their stored sketches."""
    return load_overlap(load_sketches(store_for(spark, root), Catalog(spark, root)))


# -- reference SQL (DuckDB) over views named after the landed tables -----------------
def _exact_sql() -> str:
    ids = " UNION ALL ".join(f"SELECT DISTINCT '{t}' AS table_name, _dlt_load_id AS load_id, id FROM {t}"
                             for t in LANDED_TABLES)
    return f"""
WITH i AS ({ids}),
l AS (SELECT table_name, load_id, count(id) AS n, TRY_CAST(load_id AS DECIMAL(38,18)) AS k
      FROM i GROUP BY table_name, load_id),
p AS (SELECT o.table_name, o.load_id AS older_load, n.load_id AS newer_load, o.n AS old_n, n.n AS new_n,
        (SELECT count(*) FROM i AS a JOIN i AS b USING (table_name, id)
         WHERE a.table_name = o.table_name AND a.load_id = o.load_id AND b.load_id = n.load_id) AS kept
      FROM l AS o JOIN l AS n ON n.table_name = o.table_name AND o.k < n.k)
SELECT table_name, older_load, newer_load, CAST(kept AS DOUBLE) AS kept_ids,
  CAST(new_n - kept AS DOUBLE) AS new_ids, CAST(old_n - kept AS DOUBLE) AS lost_ids
FROM p
"""


LOAD_OVERLAP_ESTIMATE_SQL = _exact_sql()

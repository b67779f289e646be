"""The landing listing: which loads of which tables landed and finished.

The listing has one row per landed file, ``path``, ``table_name``,
``load_id``, ``file_name``, ``updated_at`` and ``size_bytes``.  A load of a
table is finished once it has a ``_SUCCESS`` entry.  The listing grows with
the number of files, not with the data, so every query here is a small
aggregation; none collects it to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.functions import load_key
from ludex.sources.catalog import LANDED_TABLES, LOAD_ID, Catalog

SUCCESS_FILE = "_SUCCESS"


def _is_success() -> Column:
    return F.col("file_name") == F.lit(SUCCESS_FILE)


def _load_order(load_id: str = "load_id") -> Column:
    """Numeric order of load ids, then the text, so the choice is stable."""
    return F.struct(load_key(load_id).alias("k"), F.col(load_id).alias("t"))


def load_status(listing: DataFrame) -> DataFrame:
    """One row per (table_name, load_id): data files, bytes, whether finished,
    and the last update of its data files."""
    data = ~_is_success()
    return listing.groupBy("table_name", "load_id").agg(
        F.count_if(data).cast("bigint").alias("data_files"),
        F.coalesce(F.sum(F.when(data, F.col("size_bytes"))), F.lit(0)).cast("bigint")
        .alias("data_bytes"),
        F.max(_is_success()).alias("finished"),
        F.max(F.when(data, F.col("updated_at"))).alias("last_updated_at"),
    )


def latest_snapshot_of(listing: DataFrame) -> DataFrame:
    """Per table, the load a refresh should read: the numerically greatest
    finished load, its file count and bytes, the newest listed load, and
    whether the table is behind the newest chosen load of any table."""
    status = load_status(listing).withColumn("_order", _load_order())
    per_table = status.groupBy("table_name").agg(
        F.max_by(F.struct("load_id", "data_files", "data_bytes"),
                 F.when(F.col("finished") & load_key("load_id").isNotNull(), F.col("_order")))
        .alias("chosen"),
        F.max_by("load_id", F.when(load_key("load_id").isNotNull(), F.col("_order")))
        .alias("newest_listed_load_id"),
    )
    # One row per table: the window over all tables holds a handful of rows.
    everywhere = Window.partitionBy()
    chosen_key = load_key("chosen.load_id")
    return per_table.select(
        "table_name",
        F.col("chosen.load_id").alias("chosen_load_id"),
        F.coalesce(F.col("chosen.data_files"), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.col("chosen.data_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        "newest_listed_load_id",
        (chosen_key.isNull() | (chosen_key < F.max(chosen_key).over(everywhere)))
        .alias("stale"),
    )


def latest_file_per_table_of(listing: DataFrame) -> DataFrame:
    """Per table, the single most recently updated data file (ties to the
    greater path), whichever load it belongs to."""
    order = F.when(~_is_success(), F.struct("updated_at", "path"))
    best = listing.groupBy("table_name").agg(
        F.max_by(F.struct("path", "load_id", "updated_at"), order).alias("f"))
    return best.select("table_name", "f.path", "f.load_id", "f.updated_at")


def unfinished_files_of(listing: DataFrame) -> DataFrame:
    """Files of loads that never finished, and whether the same table has a
    finished load that is numerically newer."""
    status = load_status(listing)
    newest_finished = (status.where("finished")
                       .groupBy("table_name")
                       .agg(F.max(load_key("load_id")).alias("_newest_finished")))
    unfinished = status.where(~F.col("finished")).select("table_name", "load_id")
    return (listing.join(unfinished, ["table_name", "load_id"], "left_semi")
            .join(newest_finished, "table_name", "left")
            .select("path", "table_name", "load_id", "size_bytes",
                    F.coalesce(load_key("load_id") < F.col("_newest_finished"),
                               F.lit(False)).alias("newer_finished")))


def landed_row_counts(cat: Catalog, tables: Iterable[str] = LANDED_TABLES) -> DataFrame:
    """Rows per (table, load id text) of the landed tables, stacked."""
    parts = [cat.table(t).groupBy(F.col(LOAD_ID).alias("load_id")).count()
             .select(F.lit(t).alias("table_name"), "load_id",
                     F.col("count").alias("landed_rows"))
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_report_of(listing: DataFrame, counts: DataFrame) -> DataFrame:
    """Per listed load: files, bytes, finished, last update and landed rows."""
    return (load_status(listing)
            .join(counts, ["table_name", "load_id"], "left")
            .select("table_name", "load_id", "data_files", "data_bytes", "finished",
                    "last_updated_at",
                    F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint")
                    .alias("landed_rows")))


def catalog_freshness_of(listing: DataFrame, max_age_seconds: int = 129_600) -> DataFrame:
    """Per table, how far its chosen load is behind the newest listed load.

    ``stopped`` marks tables without a finished load or with one older than
    ``max_age_seconds`` (one and a half daily runs).
    """
    key = load_key("load_id")
    # One row for each daily load.
    loads = listing.select(key.alias("k")).where("k is not null").distinct().select(
        "k", (F.row_number().over(Window.orderBy(F.desc("k"))) - 1).alias("newer"))
    chosen = load_key("chosen_load_id")
    age = F.floor(loads.agg(F.max("k")).scalar()) - F.floor(chosen)
    return latest_snapshot_of(listing).join(loads, chosen == F.col("k"), "left").select(
        "table_name", "chosen_load_id", age.cast("bigint").alias("age_seconds"),
        F.coalesce("newer", loads.agg(F.count("*")).scalar()).cast("bigint").alias("missed_loads"),
    ).withColumn("stopped", F.col("age_seconds").isNull() | (F.col("age_seconds") > max_age_seconds))


def expired_files_of(listing: DataFrame, keep: int = 2) -> DataFrame:
    """Files of finished loads older than the newest ``keep`` finished loads of
    their table.

    This only lists.  Whoever removes the files should remove the ``_SUCCESS``
    entries first, so that a partly removed load never counts as finished.
    """
    if keep < 1:
        raise ValueError("keep must be at least 1")
    number = load_key("load_id")
    newest_first = Window.partitionBy("table_name").orderBy(number.desc())
    expired = (load_status(listing).where(F.col("finished") & number.isNotNull())
               .withColumn("place", F.rank().over(newest_first))
               .where(F.col("place") > keep).select("table_name", "load_id"))
    return (listing.join(expired, ["table_name", "load_id"], "left_semi")
            .select("path", "table_name", "load_id", "size_bytes"))


#: How a source load chooses among the landed loads of a table.
NEWEST_FINISHED, NEWEST_FILE = "newest_finished", "newest_file"


def chosen_loads_of(listing: DataFrame, rule: str = NEWEST_FINISHED) -> DataFrame:
    """``table_name`` and the ``load_id`` that a source load reads: the newest
    finished load, or the load of the file updated last, finished or not."""
    if rule == NEWEST_FINISHED:
        return latest_snapshot_of(listing).select(
            "table_name", F.col("chosen_load_id").alias("load_id"))
    if rule == NEWEST_FILE:
        return latest_file_per_table_of(listing).select("table_name", "load_id")
    raise ValueError(f"unknown rule {rule!r}")


def source_load_report_of(listing: DataFrame, counts: DataFrame,
                          tables: Iterable[str] = LANDED_TABLES) -> DataFrame:
    """Per rule and table, the load that is read, whether it finished and its rows."""
    rules = (NEWEST_FINISHED, NEWEST_FILE)
    every = listing.sparkSession.createDataFrame(
        [(r, t) for r in rules for t in tables], "rule STRING, table_name STRING")
    chosen = [chosen_loads_of(listing, r).withColumn("rule", F.lit(r)) for r in rules]
    finished = load_status(listing).select("table_name", "load_id", "finished")
    return (every.join(chosen[0].unionByName(chosen[1]), ["rule", "table_name"], "left")
            .join(finished, ["table_name", "load_id"], "left")
            .join(counts, ["table_name", "load_id"], "left")
            .select("rule", "table_name", "load_id",
                    F.coalesce("finished", F.lit(False)).alias("finished"),
                    F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("loaded_rows")))


# -- queries over a catalog folder --------------------------------------------
LISTING = "landed_files"


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).table(LISTING)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return latest_snapshot_of(_listing(spark, root))


def latest_file_per_table(spark: SparkSession, root: str) -> DataFrame:
    return latest_file_per_table_of(_listing(spark, root))


def unfinished_load_cleanup(spark: SparkSession, root: str) -> DataFrame:
    return unfinished_files_of(_listing(spark, root))


def load_report(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return load_report_of(cat.table(LISTING), landed_row_counts(cat))


def catalog_freshness(spark: SparkSession, root: str) -> DataFrame:
    return catalog_freshness_of(_listing(spark, root))


def expire_old_loads(spark: SparkSession, root: str, keep: int = 2) -> DataFrame:
    return expired_files_of(_listing(spark, root), keep)


def source_load_report(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return source_load_report_of(cat.table(LISTING), landed_row_counts(cat))


# -- reference SQL (DuckDB) over views named after the landed tables -----------------
_STATUS_SQL = """
SELECT table_name, load_id,
  count(*) FILTER (WHERE file_name <> '_SUCCESS') AS data_files,
  coalesce(sum(size_bytes) FILTER (WHERE file_name <> '_SUCCESS'), 0) AS data_bytes,
  bool_or(file_name = '_SUCCESS') AS finished,
  max(updated_at) FILTER (WHERE file_name <> '_SUCCESS') AS last_updated_at,
  TRY_CAST(load_id AS DECIMAL(38,18)) AS k
FROM landed_files GROUP BY table_name, load_id
"""

LATEST_SNAPSHOT_SQL = f"""
WITH s AS ({_STATUS_SQL}),
t AS (SELECT table_name,
        arg_max(load_id, (k, load_id)) FILTER (WHERE finished AND k IS NOT NULL) AS chosen_load_id,
        arg_max(load_id, (k, load_id)) FILTER (WHERE k IS NOT NULL) AS newest_listed_load_id
      FROM s GROUP BY table_name)
SELECT t.table_name, t.chosen_load_id, coalesce(s.data_files, 0) AS files,
  coalesce(s.data_bytes, 0) AS bytes, t.newest_listed_load_id,
  t.chosen_load_id IS NULL OR TRY_CAST(t.chosen_load_id AS DECIMAL(38,18)) <
    (SELECT max(TRY_CAST(chosen_load_id AS DECIMAL(38,18))) FROM t) AS stale
FROM t LEFT JOIN s ON s.table_name = t.table_name AND s.load_id = t.chosen_load_id
"""

LATEST_FILE_PER_TABLE_SQL = """
SELECT t.table_name, f.path, f.load_id, f.updated_at
FROM (SELECT DISTINCT table_name FROM landed_files) AS t
LEFT JOIN (SELECT table_name, arg_max(path, (updated_at, path)) AS best FROM landed_files
           WHERE file_name <> '_SUCCESS' GROUP BY table_name) AS b ON b.table_name = t.table_name
LEFT JOIN landed_files AS f ON f.path = b.best
"""

UNFINISHED_LOAD_CLEANUP_SQL = f"""
WITH s AS ({_STATUS_SQL}),
newest AS (SELECT table_name, max(k) AS k FROM s WHERE finished GROUP BY table_name)
SELECT f.path, f.table_name, f.load_id, f.size_bytes,
  coalesce(TRY_CAST(f.load_id AS DECIMAL(38,18)) < n.k, false) AS newer_finished
FROM landed_files f JOIN s ON s.table_name = f.table_name AND s.load_id = f.load_id
LEFT JOIN newest n ON n.table_name = f.table_name
WHERE NOT s.finished
"""

LOAD_REPORT_SQL = f"""
WITH s AS ({_STATUS_SQL}),
rows AS ({' UNION ALL '.join(f"SELECT '{t}' AS table_name, _dlt_load_id AS load_id, count(*) AS n FROM {t} GROUP BY 2" for t in LANDED_TABLES)})
SELECT s.table_name, s.load_id, s.data_files, s.data_bytes, s.finished, s.last_updated_at,
  coalesce(rows.n, 0) AS landed_rows
FROM s LEFT JOIN rows ON rows.table_name = s.table_name AND rows.load_id = s.load_id
"""

CATALOG_FRESHNESS_SQL = f"""
WITH c AS (SELECT table_name, chosen_load_id, TRY_CAST(chosen_load_id AS DECIMAL(38,18)) AS k
           FROM ({LATEST_SNAPSHOT_SQL}) AS s),
l AS (SELECT DISTINCT TRY_CAST(load_id AS DECIMAL(38,18)) AS k FROM landed_files),
a AS (SELECT c.table_name, c.chosen_load_id,
        CAST(floor((SELECT max(k) FROM l)) - floor(c.k) AS BIGINT) AS age_seconds,
        (SELECT count(*) FROM l WHERE l.k IS NOT NULL AND (c.k IS NULL OR l.k > c.k)) AS missed_loads
      FROM c)
SELECT *, age_seconds IS NULL OR age_seconds > 129600 AS stopped FROM a
"""

EXPIRE_OLD_LOADS_SQL = f"""
WITH s AS (SELECT * FROM ({_STATUS_SQL}) AS s WHERE finished)
SELECT f.path, f.table_name, f.load_id, f.size_bytes
FROM landed_files f JOIN s ON s.table_name = f.table_name AND s.load_id = f.load_id
WHERE (SELECT count(*) FROM s AS newer WHERE newer.table_name = s.table_name AND newer.k > s.k) >= 2
"""

SOURCE_LOAD_REPORT_SQL = f"""
WITH every AS (SELECT unnest([{', '.join(f"'{t}'" for t in LANDED_TABLES)}]) AS table_name),
chosen AS (
  SELECT 'newest_finished' AS rule, e.table_name, c.chosen_load_id AS load_id
  FROM every e LEFT JOIN ({LATEST_SNAPSHOT_SQL}) AS c USING (table_name)
  UNION ALL
  SELECT 'newest_file', e.table_name, c.load_id
  FROM every e LEFT JOIN ({LATEST_FILE_PER_TABLE_SQL}) AS c USING (table_name))
SELECT c.rule, c.table_name, c.load_id, coalesce(r.finished, false) AS finished,
  coalesce(r.landed_rows, 0) AS loaded_rows
FROM chosen c LEFT JOIN ({LOAD_REPORT_SQL}) AS r
  ON r.table_name = c.table_name AND r.load_id = c.load_id
"""

"""Loading the source tables and the daily refresh.

``load_source_tables`` reads, per landed table, the newest finished load
named by the landing listing, parses the games cover JSON and overwrites one
stored catalog table per landed table.  ``refresh_catalog`` runs the whole
day: land the fetched API pages as a new load, choose the newest finished
load of every table, load the source tables, rebuild and describe the three
models, run the data checks and drop the cached serving frame.

Only per-table metadata (the chosen load of each table) reaches the driver.
A failed write raises before any model is rebuilt, so the models are never
rebuilt on a partial refresh.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions import parse_json_struct
from ludex.operators import Check, check_violations
from ludex.plans import models
from ludex.plans.tables import TableStore, run_concurrently, store_for
from ludex.session import run_folder
from ludex.sources import api_pages
from ludex.sources.catalog import GAMES, LANDED_TABLES, LOAD_ID, Catalog, load_number
from ludex.sources.landing import (
    LISTING,
    NEWEST_FINISHED,
    SUCCESS_FILE,
    chosen_loads_of,
    landed_row_counts,
)
from ludex.sources.landing_folder import FoundLoad, found_loads, read_load

MODEL_CHECKS = {
    "games_dashboard": [Check("games_dashboard", "id", "not_null"),
                        Check("games_dashboard", "id", "unique"),
                        Check("games_dashboard", "name", "not_null")],
    "site_popularity": [Check("site_popularity", "game_id", "not_null"),
                        Check("site_popularity", "game_id", "unique")],
    "store_popularity": [Check("store_popularity", "game_id", "not_null"),
                         Check("store_popularity", "game_id", "unique")],
}


def model_data_checks_of(frames: Mapping[str, DataFrame]) -> DataFrame:
    """The seven declared checks over the three models."""
    out = None
    for model, checks in MODEL_CHECKS.items():
        part = check_violations(frames[model], model, checks)
        out = part if out is None else out.unionByName(part)
    return out


def model_data_checks(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return model_data_checks_of({
        "games_dashboard": models.games_dashboard_of(cat),
        "site_popularity": models.site_popularity_of(cat),
        "store_popularity": models.store_popularity_of(cat),
    })


# -- source tables ---------------------------------------------------------------
@dataclass(frozen=True)
class ChosenLoad:
    table: str
    load_id: str | None
    folder: str | None = None  # a landing folder holding the load, if not the catalog


def parse_source(table: str, df: DataFrame) -> DataFrame:
    """Per-table parsing on load: the games cover JSON becomes a struct."""
    if table == GAMES and "cover" in df.columns:
        return df.withColumn("cover", parse_json_struct("cover"))
    return df


def read_chosen(cat: Catalog, chosen: ChosenLoad) -> DataFrame:
    """The rows of one chosen load, from its landing folder or the catalog."""
    if chosen.folder is not None:
        return cat.spark.read.parquet(chosen.folder)
    number = load_number(chosen.load_id)
    for load in cat.loads(chosen.table):
        if load.number == number:
            return cat.rows_of(chosen.table, load)
    return cat.table(chosen.table).where(F.col(LOAD_ID) == F.lit(chosen.load_id))


def choose_loads(listing: DataFrame, tables=LANDED_TABLES,
                 rule: str = NEWEST_FINISHED) -> dict[str, str | None]:
    """The load to read per table (one small row per table)."""
    rows = chosen_loads_of(listing, rule).collect()
    chosen = {r["table_name"]: r["load_id"] for r in rows}
    return {t: chosen.get(t) for t in tables}


def load_source_tables_into(store: TableStore, cat: Catalog,
                            chosen: Mapping[str, ChosenLoad]) -> list[dict]:
    """Overwrite one stored table per landed table with its chosen load.

    Tables with no finished load are skipped and reported, and their stored
    table is left as it was.  A write error propagates.
    """
    tasks = {table: (lambda t=table, c=load: store.overwrite(
                 t, parse_source(t, read_chosen(cat, c))))
             for table, load in chosen.items() if load.load_id is not None}
    cat.prefetch(*[t for t, c in chosen.items() if c.load_id is not None and c.folder is None])
    run_concurrently(tasks)
    return [{"table_name": table, "load_id": load.load_id,
             "status": "loaded" if load.load_id is not None else "skipped"}
            for table, load in chosen.items()]


def load_source_tables(spark: SparkSession, root: str,
                       rule: str = NEWEST_FINISHED) -> DataFrame:
    """Load the load that ``rule`` chooses for every table; return the stored games.

    The stored table ``load_report`` then tells which load each table came from.
    """
    cat = Catalog(spark, root)
    chosen = {t: ChosenLoad(t, lid) for t, lid in choose_loads(cat.table(LISTING), rule=rule).items()}
    store = store_for(spark, root)
    report = load_source_tables_into(store, cat, chosen)
    store.overwrite("load_report", spark.createDataFrame(
        report, "table_name STRING, load_id STRING, status STRING"),
        "The load chosen for each source table, or skipped without a finished one.")
    return store.read(GAMES)


def load_from_folder(store: TableStore, landing: str) -> DataFrame:
    """Load each table's newest finished load straight from a landing folder.

    Overwrites one stored source table per landed table, as
    :func:`load_source_tables` does; a table without a finished load keeps what it
    has.  Returns ``table_name``, the ``load_id`` read, its ``loaded_rows`` and
    ``skipped_loads``, the unfinished loads that are newer.
    """
    spark = store.spark

    def load(table: str, loads: list[FoundLoad]) -> tuple:
        finished = [i for i, found in enumerate(loads) if found.finished]
        if not finished:
            return table, None, 0, len(loads)
        chosen = loads[finished[-1]]
        rows = read_load(spark, chosen)
        if rows is not None:
            rows = parse_source(table, rows)
        elif store.exists(table):
            rows = store.read(table).limit(0)
        loaded = 0 if rows is None else store.overwrite(
            table, rows, source_loads={table: chosen.load_id}).count()
        return table, chosen.load_id, loaded, len(loads) - 1 - finished[-1]

    report = run_concurrently({t: (lambda t=t, found=found: load(t, found))
                               for t, found in found_loads(spark, landing).items()})
    return spark.createDataFrame(
        list(report.values()),
        "table_name STRING, load_id STRING, loaded_rows BIGINT, skipped_loads BIGINT")


# -- landing fetched pages ---------------------------------------------------------
LANDED_FETCH_SCHEMA = ("table_name STRING, load_id STRING, landed_rows BIGINT, "
                       "new_columns ARRAY<STRING>, table_loads BIGINT, table_rows BIGINT, "
                       "folder STRING")


def land_fetch(responses: DataFrame, landing: str, load_id: str) -> dict[str, str]:
    """Write each fetched resource as Parquet under ``<landing>/<resource>/<load_id>/``.

    Spark's file committer writes ``_SUCCESS`` only after every file of the
    resource is written, which is what marks the load finished.  Nested
    objects and arrays stay JSON text; keys the declared schema lacks become
    new text columns, also if they differ from another key only in case.
    Returns the folder of each landed resource.
    """
    recs = api_pages.page_records(api_pages.counted_responses(responses))
    recs.persist()
    try:
        # Resources and their record keys: bounded by the API's fields.
        keys: dict[str, set] = {}
        for row in (recs.select("resource", F.explode(F.json_object_keys("record")).alias("k"))
                    .distinct().collect()):
            keys.setdefault(row["resource"], set()).add(row["k"])
        # A resource without records has nothing to land.
        resources = sorted(keys)

        def land(resource: str) -> str:
            mine = recs.where(F.col("resource") == resource)
            schema = (api_pages.GAME_RECORD_SCHEMA if resource == api_pages.GAMES_RESOURCE
                      else api_pages.LOOKUP_RECORD_SCHEMAS.get(resource, "id BIGINT"))
            typed = api_pages.typed_records(mine, schema, sorted(keys.get(resource, ()))) \
                .withColumn(LOAD_ID, F.lit(load_id))
            folder = posixpath.join(landing, resource, load_id)
            typed.write.mode("errorifexists").parquet(folder)
            return folder

        return run_concurrently({r: (lambda r=r: land(r)) for r in resources})
    finally:
        recs.unpersist()


def finished_markers(spark: SparkSession, folders: Mapping[str, str], load_id: str) -> DataFrame:
    """A ``_SUCCESS`` listing entry for each freshly landed folder: its write
    committed, so the load is finished.  One small row per table."""
    rows = [(f"{folder.rstrip('/')}/{SUCCESS_FILE}", table, load_id, SUCCESS_FILE, 0)
            for table, folder in folders.items()]
    return (spark.createDataFrame(rows, "path STRING, table_name STRING, load_id STRING, "
                                        "file_name STRING, size_bytes BIGINT")
            .withColumn("updated_at", F.current_timestamp()))


def rebuild_models(store: TableStore) -> dict[str, DataFrame]:
    """Rebuild the three models from the source tables loaded into ``store``."""
    loaded = {t: store.read(t) for t in LANDED_TABLES if store.exists(t)}
    # Stored sources hold one load each; cover is turned back to JSON text so
    # the models read the same shape as the landed tables.
    loaded[GAMES] = loaded[GAMES].withColumn("cover", F.to_json("cover"))
    sources = Catalog(store.spark, tables=loaded)
    built = {
        "site_popularity": models.site_popularity_of(sources),
        "store_popularity": models.store_popularity_of(sources),
        "games_dashboard": models.games_dashboard_of(sources),
    }
    loads = models.newest_loads(sources)
    return run_concurrently({
        name: (lambda name=name, df=df: store.overwrite(
            name, df, models.MODEL_DESCRIPTIONS[name], models.COLUMN_DESCRIPTIONS[name],
            source_loads=loads))
        for name, df in built.items()})


def land_daily_fetch(spark: SparkSession, root: str,
                     load_id: str = api_pages.FETCH_LOAD_ID) -> DataFrame:
    """Land the stored fetch as load ``load_id`` and report it per resource.

    Each resource lands under ``<landing>/<resource>/<load_id>/`` in a landing
    folder of this run.  The stored table ``landed_fetches`` names the folder of
    every load; landing a load again replaces its entry.  The report has the rows
    landed, the record keys that are new to the table, and the loads and rows of
    the table with this load and those landed before.
    """
    cat = Catalog(spark, root)
    store = store_for(spark, root)
    landing = posixpath.join(posixpath.dirname(store.location), "landing",
                             posixpath.basename(store.location), uuid.uuid4().hex[:12])
    responses = cat.table(api_pages.RESPONSES)
    folders = land_fetch(responses, landing, load_id)
    # A row for each resource and fetch.
    entries = [tuple(r) for r in store.read("landed_fetches").collect()
               if r["load_id"] != load_id] if store.exists("landed_fetches") else []
    known = [t for t in folders if t in LANDED_TABLES]
    earlier: dict[str, dict[str, int]] = {t: {} for t in folders}
    for table, load, rows, *_ in entries:
        earlier.setdefault(table, {})[load] = rows
    for row in landed_row_counts(cat, known).collect() if known else []:
        earlier[row["table_name"]][row["load_id"]] = row["landed_rows"]

    keys: dict[str, list[str]] = {t: [] for t in folders}  # bounded by the API's fields
    records = api_pages.page_records(api_pages.counted_responses(responses))
    for row in records.select("resource", F.explode(F.json_object_keys("record")).alias("k")) \
            .distinct().collect():
        keys[row["resource"]].append(row["k"])
    for table, folder in folders.items():
        old = set(cat.table(table).columns) if table in known else set()
        landed = spark.read.parquet(folder).count()
        loads = {**earlier[table], load_id: landed}
        entries.append((table, load_id, landed, sorted(set(keys[table]) - old), len(loads),
                        sum(loads.values()), folder))
    return store.overwrite("landed_fetches", spark.createDataFrame(entries, LANDED_FETCH_SCHEMA),
                           "Every landed fetch, by resource.").where(
        F.col("load_id") == load_id).drop("folder")


def refresh_served_screens(spark: SparkSession, root: str,
                           load_id: str = api_pages.FETCH_LOAD_ID,
                           store: TableStore | None = None) -> DataFrame:
    """Run the daily refresh and return the rows that screens on ``store`` read.

    As for :func:`refresh_catalog`, the store is a new one unless it is given.
    """
    from ludex.plans import serving

    store = store or trial_store(spark)
    report = refresh_catalog(spark, root, load_id, store)
    store.overwrite("refresh_report", report, "What the last refresh loaded and checked.")
    return store.read("games_dashboard").select(*serving.SERVING_COLUMNS)


def trial_store(spark: SparkSession) -> TableStore:
    """A new store in a folder of its own."""
    work = run_folder(spark, "refresh")
    return TableStore(spark, posixpath.join(work, "warehouse"),
                      "ludex_refresh_" + posixpath.basename(work))


def refresh_catalog(spark: SparkSession, root: str,
                    load_id: str = api_pages.FETCH_LOAD_ID,
                    store: TableStore | None = None) -> DataFrame:
    """The daily full refresh; returns a report of what was loaded and the
    results of the data checks.

    The refreshed tables and models go to ``store``; by default a new store in
    this run's folder, so a trial refresh never replaces the tables that the
    screens of ``root`` are served from.  Pass ``store_for(spark, root)`` to
    refresh those.
    """
    from ludex.plans import serving

    cat = Catalog(spark, root)
    work = run_folder(spark, "refresh")
    store = store or trial_store(spark)
    folders = land_fetch(cat.table(api_pages.RESPONSES), posixpath.join(work, "landing"),
                         load_id)
    listing = cat.table(LISTING).unionByName(finished_markers(spark, folders, load_id),
                                             allowMissingColumns=True)
    chosen_ids = choose_loads(listing)
    chosen = {t: ChosenLoad(t, lid, folders.get(t) if lid == load_id else None)
              for t, lid in chosen_ids.items()}
    report = load_source_tables_into(store, cat, chosen)

    stored = rebuild_models(store)
    if store.location == store_for(spark, root).location:
        serving.CACHE.invalidate(root)
    checks = model_data_checks_of(stored).collect()

    rows = [(r["table_name"], "load", r["load_id"], r["status"], None) for r in report]
    rows += [(c["model"], f"check {c['check_name']} {c['column_name']}", None,
              "passed" if c["passed"] else "failed", c["violations"]) for c in checks]
    return spark.createDataFrame(rows, "table_name STRING, step STRING, load_id STRING, "
                                       "status STRING, violations BIGINT")


# -- descriptions and exports ------------------------------------------------------
def persist_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Attach the documented descriptions to the stored models (building any
    model not stored yet) and return them as stored."""
    store = store_for(spark, root)
    cat = Catalog(spark, root)
    builders = {"games_dashboard": models.games_dashboard_of,
                "site_popularity": models.site_popularity_of,
                "store_popularity": models.store_popularity_of}
    rows = []
    for name, build in builders.items():
        if not store.exists(name):
            store.overwrite(name, build(cat))
        store.describe(name, models.MODEL_DESCRIPTIONS[name], models.COLUMN_DESCRIPTIONS[name])
        for col, text in store.descriptions(name).items():
            rows.append((name, col or None, text))
    return spark.createDataFrame(rows, "table_name STRING, column_name STRING, "
                                       "description STRING")


def export_dashboard_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Write all dashboard columns as Parquet partitioned by release_year
    (NULL years in their own partition) and return id, name,
    first_release_date and release_year read back.

    Each export is a new version folder that the stored table
    ``games_dashboard_by_year`` then points at, so it replaces the previous
    export for every reader while nothing is deleted; readers filtering on
    release_year skip the other years' folders.
    """
    dashboard = models.stored_dashboard(spark, root)
    out = dashboard.withColumn("release_year", F.year("first_release_date"))
    stored = store_for(spark, root).overwrite(
        "games_dashboard_by_year", out,
        "The dashboard partitioned by release year.", partition_by=["release_year"])
    return stored.select("id", "name", "first_release_date",
                         F.col("release_year").cast("int").alias("release_year"))


def _model_checks_sql() -> str:
    d = f"({models.GAMES_DASHBOARD_SQL})"
    site = f"({models.SITE_POPULARITY_SQL})"
    store = f"({models.STORE_POPULARITY_SQL})"

    def nn(model, src, col):
        return (f"SELECT '{model}' AS model, '{col}' AS column_name, 'not_null' AS check_name, "
                f"count(*) FILTER (WHERE {col} IS NULL) AS violations FROM {src} AS t")

    def uq(model, src, col):
        return (f"SELECT '{model}', '{col}', 'unique', count(*) FROM "
                f"(SELECT {col} FROM {src} AS t WHERE {col} IS NOT NULL GROUP BY {col} "
                f"HAVING count(*) > 1) AS r")
    parts = [nn("games_dashboard", d, "id"), nn("games_dashboard", d, "name"),
             uq("games_dashboard", d, "id"), nn("site_popularity", site, "game_id"),
             uq("site_popularity", site, "game_id"), nn("store_popularity", store, "game_id"),
             uq("store_popularity", store, "game_id")]
    return ("SELECT model, column_name, check_name, violations, violations = 0 AS passed FROM ("
            + " UNION ALL ".join(parts) + ") AS c")


MODEL_DATA_CHECKS_SQL = _model_checks_sql()

EXPORT_DASHBOARD_BY_YEAR_SQL = f"""
SELECT id, name, first_release_date, CAST(year(first_release_date) AS INTEGER) AS release_year
FROM ({models.GAMES_DASHBOARD_SQL}) AS d
"""

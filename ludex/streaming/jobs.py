"""Structured Streaming jobs over the landed tables and the API responses.

Every job reads a folder of Parquet files as a stream, keeps its progress in
a checkpoint under the shared folder, and writes so that a restarted or
replayed micro-batch changes nothing:

* ``foreachBatch`` sinks write each batch's output into a new folder under
  its batch id (``epoch=<id>/attempt=<id>``); a batch replayed after a
  failure writes another attempt, and readers keep one attempt per batch;
* readers fold those folders with an order-independent maximum (the latest
  version of a measurement, the latest running count of a window, the latest
  fetch of a page), so arrival order, batch sizes and stops do not matter;
* the watermarked job uses the file sink, whose own log makes it exactly once.

``run_available`` drives a query to the end of the available input
(``availableNow``, the default trigger), which is how a scheduled run or a
test uses them; pass ``trigger={"processingTime": "1 minute"}`` to a
``start_*`` function to run it continuously.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludex.functions import load_key
from ludex.session import matching_paths, run_folder
from ludex.sources import api_pages
from ludex.sources.catalog import LOAD_ID

POPULARITY_COLUMNS = ["id", "game_id", "external_popularity_source", "popularity_type", "value",
                      "calculated_at", "updated_at", LOAD_ID]


def _is_folder(spark: SparkSession, source: str) -> bool:
    """Whether a table's path is a folder of files, as its files' paths show."""
    files = spark.read.parquet(source).inputFiles()
    return not files or f"/{posixpath.basename(source.rstrip('/'))}/" in files[0]


def stream_of(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files read as a stream with their schema.

    ``source`` is a folder, or ``<folder>/<file name pattern>``: a stream
    source watches a folder, and the pattern selects the files in it that
    belong to the table.
    """
    folder, pattern = source, None
    if "*" in posixpath.basename(source) or not _is_folder(spark, source):
        folder, pattern = posixpath.dirname(source), posixpath.basename(source)
    batch_reader = spark.read
    reader = spark.readStream
    if pattern:
        batch_reader = batch_reader.option("pathGlobFilter", pattern)
        reader = reader.option("pathGlobFilter", pattern)
    reader = reader.schema(batch_reader.parquet(folder).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


AVAILABLE_NOW = {"availableNow": True}


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


COMPLETE = "epoch INT, attempt STRING"


def epoch_sink(folder: str, reduce: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function writing ``reduce(batch)`` into a new
    ``<folder>/epoch=<batch id>/attempt=<id>`` folder.  An attempt counts once
    it is complete and noted under ``<folder>-complete``.  A batch replayed
    after a failure writes its rows again under another attempt; readers keep
    one complete attempt per batch, so nothing is doubled, cut or deleted."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        (reduce(batch).write.mode("errorifexists")
         .parquet(posixpath.join(folder, f"epoch={epoch_id}", f"attempt={attempt}")))
        (batch.sparkSession.createDataFrame([(epoch_id, attempt)], COMPLETE).coalesce(1)
         .write.mode("append").parquet(f"{folder}-complete"))
    return write


def _epochs(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows written by ``epoch_sink``: the first complete
    attempt of each batch."""
    if not matching_paths(spark, f"{folder}-complete"):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, attempt STRING").parquet(folder)
    complete = spark.read.schema(COMPLETE).parquet(f"{folder}-complete")
    # One row per attempt folder: as many as batches were run.
    first = complete.groupBy("epoch").agg(F.min("attempt").alias("attempt"))
    return rows.join(first, ["epoch", "attempt"], "left_semi").drop("attempt")


# -- latest version of each measurement ----------------------------------------------------
def measurement_order():
    """Which version of a measurement wins: load (numerically), then
    updated_at, then value; remaining ties go to the greater other columns (a
    value before NULL), so the kept row never depends on arrival order."""
    return F.struct(load_key(LOAD_ID).alias("_load"), F.col("updated_at"), F.col("value"),
                    F.col("game_id"), F.col("external_popularity_source"),
                    F.col("popularity_type"), F.col("calculated_at"), F.col(LOAD_ID))


def latest_per_id(df: DataFrame) -> DataFrame:
    """One row per measurement id: its greatest version (an aggregate with a
    partial step, so repeated ids are folded before the shuffle)."""
    best = df.groupBy("id").agg(F.max_by(F.struct(*[c for c in POPULARITY_COLUMNS if c != "id"]),
                                         measurement_order()).alias("_r"))
    return best.select("id", *[F.col(f"_r.{c}").alias(c) for c in POPULARITY_COLUMNS if c != "id"])


def start_popularity_upsert(spark: SparkSession, source: str, work: str,
                            max_files_per_trigger: int | None = None,
                            trigger: dict | None = None) -> StreamingQuery:
    stream = stream_of(spark, source, max_files_per_trigger).select(*POPULARITY_COLUMNS)
    return (stream.writeStream
            .foreachBatch(epoch_sink(posixpath.join(work, "changes"), latest_per_id))
            .option("checkpointLocation", posixpath.join(work, "checkpoint"))
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def popularity_upsert_table(spark: SparkSession, work: str) -> DataFrame:
    """The upserted table: the latest version of every measurement id."""
    schema = ("id BIGINT, game_id BIGINT, external_popularity_source BIGINT, "
              "popularity_type BIGINT, value DOUBLE, calculated_at BIGINT, updated_at BIGINT, "
              "_dlt_load_id STRING, epoch INT")
    return latest_per_id(_epochs(spark, posixpath.join(work, "changes"), schema).drop("epoch"))


def stream_popularity_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    work = run_folder(spark, "popularity-upsert")
    run_available(start_popularity_upsert(spark, f"{root}/popularity_primitives.parquet", work))
    return popularity_upsert_table(spark, work)


# -- hourly counts, every row counted however late ----------------------------------------
def start_hourly_counts(spark: SparkSession, source: str, work: str,
                        max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Running counts per (UTC hour of calculation, source).  Without a
    watermark every window stays open, so late rows are still counted; the
    state holds one count per hour and source."""
    stream = stream_of(spark, source, max_files_per_trigger)
    # The UTC hour, whatever the session time zone.
    hour = F.timestamp_seconds(F.col("calculated_at") - F.pmod("calculated_at", F.lit(3600)))
    counts = (stream.groupBy(hour.alias("window_start"), "external_popularity_source")
              .agg(F.count("*").alias("rows")))
    return (counts.writeStream.outputMode("update")
            .foreachBatch(epoch_sink(posixpath.join(work, "counts"), lambda b: b))
            .option("checkpointLocation", posixpath.join(work, "checkpoint"))
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def hourly_counts_table(spark: SparkSession, work: str) -> DataFrame:
    """Each window's count as last emitted (the running total at the end)."""
    schema = ("window_start TIMESTAMP, external_popularity_source BIGINT, rows BIGINT, "
              "epoch INT")
    emitted = _epochs(spark, posixpath.join(work, "counts"), schema)
    return (emitted.groupBy("window_start", "external_popularity_source")
            .agg(F.max_by("rows", "epoch").alias("rows")))


def stream_popularity_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    work = run_folder(spark, "popularity-hourly")
    run_available(start_hourly_counts(spark, f"{root}/popularity_primitives.parquet", work))
    return hourly_counts_table(spark, work)


# -- watermarked windows --------------------------------------------------------------------
def start_watermarked_windows(spark: SparkSession, source: str, work: str,
                              lateness: str = "2 hours",
                              max_files_per_trigger: int | None = None,
                              trigger: dict | None = None) -> StreamingQuery:
    """Hourly counts that close a window once the watermark (greatest event
    time seen minus ``lateness``) passes its end; rows for closed windows are
    dropped, and each window is written once, when it closes."""
    stream = (stream_of(spark, source, max_files_per_trigger)
              .withColumn("event_time", F.timestamp_seconds("calculated_at"))
              .withWatermark("event_time", lateness))
    counts = (stream.groupBy(F.window("event_time", "1 hour"), "external_popularity_source")
              .agg(F.count("*").alias("rows"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"),
                      "external_popularity_source", "rows"))
    return (counts.writeStream.outputMode("append").format("parquet")
            .option("path", posixpath.join(work, "windows"))
            .option("checkpointLocation", posixpath.join(work, "checkpoint"))
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def stream_popularity_watermarked_windows(spark: SparkSession, root: str,
                                          lateness: str = "2 hours") -> DataFrame:
    work = run_folder(spark, "popularity-windows")
    run_available(start_watermarked_windows(spark, f"{root}/popularity_primitives.parquet",
                                            work, lateness))
    return spark.read.parquet(posixpath.join(work, "windows"))


# -- landing API pages ----------------------------------------------------------------------
def page_versions(batch: DataFrame) -> DataFrame:
    """The 200 responses of a batch, one per (resource, offset): the latest."""
    return api_pages.counted_responses(batch)


def start_page_landing(spark: SparkSession, source: str, work: str,
                       max_files_per_trigger: int | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Land each 200 page's records under ``pages/epoch=<id>`` together with
    its fetch time; readers keep, per (resource, offset), only the records of
    the latest fetch, so a later response replaces an earlier one and a
    replayed batch lands nothing twice."""
    def records(batch: DataFrame) -> DataFrame:
        pages = page_versions(batch)
        page = ("resource", "request_offset", "fetched_at", "request_id")
        # A row without record for each page, so that an empty page also counts.
        return api_pages.page_records(pages, keep=page).unionByName(
            pages.select(*page, F.lit(None).cast("string").alias("record")))
    return (stream_of(spark, source, max_files_per_trigger).writeStream
            .foreachBatch(epoch_sink(posixpath.join(work, "pages"), records))
            .option("checkpointLocation", posixpath.join(work, "checkpoint"))
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def landed_page_records(spark: SparkSession, work: str) -> DataFrame:
    schema = ("resource STRING, request_offset BIGINT, fetched_at TIMESTAMP, request_id BIGINT, "
              "record STRING, epoch INT")
    landed = _epochs(spark, posixpath.join(work, "pages"), schema)
    latest = (landed.groupBy("resource", "request_offset")
              .agg(F.max(F.struct("fetched_at", "request_id")).alias("_latest")))
    # A replayed or repeated epoch may hold the same page twice: keep one epoch.
    chosen = (landed.join(latest, ["resource", "request_offset"])
              .where(F.struct("fetched_at", "request_id") == F.col("_latest")))
    first_epoch = chosen.groupBy("resource", "request_offset").agg(F.min("epoch").alias("epoch"))
    return chosen.join(first_epoch, ["resource", "request_offset", "epoch"]).where(
        "record is not null").select("resource", "request_offset", "record")


def stream_land_api_pages(spark: SparkSession, root: str,
                          load_id: str = api_pages.FETCH_LOAD_ID) -> DataFrame:
    work = run_folder(spark, "land-pages")
    run_available(start_page_landing(spark, f"{root}/api_responses.parquet", work))
    recs = landed_page_records(spark, work).where(F.col("resource") == api_pages.GAMES_RESOURCE)
    return (api_pages.typed_records(recs, api_pages.GAME_RECORD_SCHEMA)
            .withColumn(LOAD_ID, F.lit(load_id)))


# -- refresh on a newly finished load -----------------------------------------------------
def start_refresh_watch(spark: SparkSession, source: str, work: str,
                        on_finished: Callable[[list[tuple[str, str]], int], None],
                        max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Watch the landing listing; for every batch that brings ``_SUCCESS``
    entries, record the finished (table, load) pairs under
    ``finished/epoch=<id>`` and call ``on_finished`` with them."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        finished = (batch.where(F.col("file_name") == "_SUCCESS")
                    .select("table_name", "load_id").distinct())
        # One row per finished (table, load): a handful per day.
        pairs = [(r["table_name"], r["load_id"]) for r in finished.collect()]
        # A new folder per attempt; a replayed batch repeats the same pairs,
        # which the choice of loads reads as one.
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        (finished.withColumn("epoch", F.lit(epoch_id)).write.mode("errorifexists")
         .parquet(posixpath.join(work, "finished", f"epoch={epoch_id}", f"attempt={attempt}")))
        if pairs:
            on_finished(pairs, epoch_id)
    return (stream_of(spark, source, max_files_per_trigger).writeStream
            .foreachBatch(handle)
            .option("checkpointLocation", posixpath.join(work, "checkpoint"))
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def stream_refresh_on_new_load(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the catalog whenever the listing shows a newly finished load:
    the source tables are reloaded and the three models rebuilt (into this run's
    own store) once per batch that finishes a load.  Returns the refreshes."""
    from ludex.plans import models
    from ludex.plans.refresh import (
        ChosenLoad, choose_loads, load_source_tables_into, rebuild_models,
    )
    from ludex.plans.tables import TableStore
    from ludex.sources.catalog import Catalog

    work = run_folder(spark, "refresh-watch")
    store = TableStore(spark, posixpath.join(work, "warehouse"),
                       "ludex_watch_" + posixpath.basename(work))
    log: list[tuple] = []

    def refresh(pairs, epoch_id):
        listing = spark.read.parquet(posixpath.join(work, "finished"))
        seen = listing.select("table_name", "load_id", F.lit("_SUCCESS").alias("file_name"),
                              F.lit(0).cast("bigint").alias("size_bytes"),
                              F.lit(None).cast("timestamp").alias("updated_at"))
        chosen = {t: ChosenLoad(t, lid) for t, lid in choose_loads(seen).items()}
        # A new catalog for each batch, as loads land while this runs.
        load_source_tables_into(store, Catalog(spark, root), chosen)
        if all(store.exists(t) for t in models.DASHBOARD_SOURCES):
            rebuild_models(store)
        for table, load_id in sorted(pairs):
            log.append((epoch_id, table, load_id, chosen[table].load_id if table in chosen else None))

    run_available(start_refresh_watch(spark, f"{root}/landed_files.parquet", work, refresh))
    return spark.createDataFrame(log, "batch BIGINT, table_name STRING, finished_load_id STRING, "
                                      "chosen_load_id STRING")


# -- reference SQL (DuckDB) for the final result after all rows have arrived ----------
STREAM_POPULARITY_LATEST_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT id, game_id, external_popularity_source, popularity_type, value, calculated_at,
    updated_at, _dlt_load_id,
    row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(_dlt_load_id AS DECIMAL(38,18)) DESC
                       NULLS LAST, updated_at DESC, value DESC, game_id DESC NULLS LAST,
                       external_popularity_source DESC NULLS LAST,
                       popularity_type DESC NULLS LAST, calculated_at DESC NULLS LAST,
                       _dlt_load_id DESC) AS rn
  FROM popularity_primitives) WHERE rn = 1
"""

STREAM_POPULARITY_HOURLY_COUNTS_SQL = """
SELECT make_timestamp((calculated_at - (calculated_at % 3600 + 3600) % 3600) * 1000000)
    AS window_start,
  external_popularity_source, count(*) AS rows
FROM popularity_primitives GROUP BY 1, 2
"""

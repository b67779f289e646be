"""Popularity scores per game, kept current while measurements stream in.

Each micro-batch is reduced to the greatest value per game and metric and folded
into the stored scores, one row per game.  Taking a maximum twice changes
nothing, so a repeated batch does no harm.  Every batch writes a new version of
the scores and then notes it as complete; readers use the last complete one, so
the table can be read at any time.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludex.functions import load_key
from ludex.operators import pivot_max_columns
from ludex.plans.models import (
    NEWEST_LOAD_SQL,
    SITE_SCORE_COLUMNS,
    SITE_SCORES,
    SITE_SOURCE,
    STORE_SCORE_COLUMNS,
    STORE_SCORES,
    STORE_SOURCE,
)
from ludex.session import matching_paths, run_folder
from ludex.sources.catalog import load_number
from ludex.streaming.jobs import AVAILABLE_NOW, run_available, stream_of

SCORES = [*STORE_SCORE_COLUMNS, *SITE_SCORE_COLUMNS]
SCORE_SCHEMA = "game_id BIGINT, " + ", ".join(f"{c} DOUBLE" for c in SCORES)
VERSION_SCHEMA = "epoch BIGINT, folder STRING, newest_load STRING"


def _versions(spark: SparkSession, work: str) -> list:
    """The complete versions so far, oldest first (one small row per batch)."""
    folder = posixpath.join(work, "versions")
    if not matching_paths(spark, folder):
        return []
    return spark.read.schema(VERSION_SCHEMA).parquet(folder).orderBy("epoch", "folder").collect()


def scores_of(rows: DataFrame) -> DataFrame:
    """The ten scores of each game in some measurements of one load."""
    source = F.col("external_popularity_source")
    return rows.where(source.isin(STORE_SOURCE, SITE_SOURCE)).groupBy("game_id").agg(
        *pivot_max_columns("popularity_type", "value", STORE_SCORES, source == STORE_SOURCE),
        *pivot_max_columns("popularity_type", "value", SITE_SCORES, source == SITE_SOURCE))


def score_sink(work: str):
    """A ``foreachBatch`` function that folds each batch into the stored scores."""
    def fold(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        known = load_key("_dlt_load_id")
        newest = batch.where(known.isNotNull()).agg(F.max_by("_dlt_load_id", known)).first()[0]
        earlier = [v for v in _versions(spark, work) if v["epoch"] < epoch]
        last = earlier[-1] if earlier else None
        held = last["newest_load"] if last else None
        if newest is None and held is None:
            return
        loads = [x for x in (held, newest) if x is not None]
        current = max(loads, key=load_number)
        scores = scores_of(batch.where(known == F.lit(str(load_number(current))).cast("decimal(38,18)")))
        if held is not None and load_number(held) == load_number(current):
            stored = spark.read.schema(SCORE_SCHEMA).parquet(last["folder"])
            scores = scores.unionByName(stored).groupBy("game_id").agg(
                *[F.max(c).alias(c) for c in SCORES])
        folder = posixpath.join(work, "scores", f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
        scores.write.parquet(folder)
        (spark.createDataFrame([(epoch, folder, current)], VERSION_SCHEMA).coalesce(1)
         .write.mode("append").parquet(posixpath.join(work, "versions")))
    return fold


def start_live_scores(spark: SparkSession, source: str, work: str,
                      max_files_per_trigger: int | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Fold measurements from ``source`` into the scores stored under ``work``."""
    return (stream_of(spark, source, max_files_per_trigger).writeStream
            .foreachBatch(score_sink(work))
            .option("checkpointLocation", posixpath.join(work, "checkpoint"))
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def live_scores(spark: SparkSession, work: str) -> DataFrame:
    """Every game of the newest load seen so far with its ten scores."""
    versions = _versions(spark, work)
    if not versions:
        return spark.createDataFrame([], SCORE_SCHEMA)
    return spark.read.schema(SCORE_SCHEMA).parquet(versions[-1]["folder"])


def stream_live_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stream all measurements and return the scores they leave."""
    work = run_folder(spark, "live-scores")
    run_available(start_live_scores(spark, f"{root}/popularity_primitives.parquet", work))
    return live_scores(spark, work)


# -- reference SQL (DuckDB) over views named after the landed tables -----------------
def _scores_sql() -> str:
    metrics = [(source, code, name) for source, scores in
               ((STORE_SOURCE, STORE_SCORES), (SITE_SOURCE, SITE_SCORES)) for code, name in scores]
    columns = ", ".join(f"max(value) FILTER (WHERE external_popularity_source = {source} "
                        f"AND popularity_type = {code}) AS {name}" for source, code, name in metrics)
    return (f"SELECT game_id, {columns} FROM popularity_primitives "
            f"WHERE external_popularity_source IN ({STORE_SOURCE}, {SITE_SOURCE}) "
            f"AND {NEWEST_LOAD_SQL.format(t='popularity_primitives')} GROUP BY game_id")


STREAM_LIVE_SCORES_SQL = _scores_sql()

"""Streaming jobs survive stops and restarts and match the batch answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ludex.sources import api_pages
from ludex.streaming import jobs


def _root(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _arrive(df, folder, parts, order):
    """Write ``df`` split in ``parts`` into ``folder``, one part per call, in
    the given order of parts."""
    for i in order:
        (df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1)
         .write.mode("append").parquet(folder))


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_popularity_upsert_restarts(spark, tmp_path):
    pop = spark.read.parquet(f"{_root('odd')}/popularity_primitives.parquet")
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    _arrive(pop, source, 4, [2, 0])
    jobs.run_available(jobs.start_popularity_upsert(spark, source, work, max_files_per_trigger=1))
    _arrive(pop, source, 4, [3, 1])
    jobs.run_available(jobs.start_popularity_upsert(spark, source, work, max_files_per_trigger=1))
    # A restart with nothing new changes nothing.
    jobs.run_available(jobs.start_popularity_upsert(spark, source, work))
    got = jobs.popularity_upsert_table(spark, work)
    assert _rows(got) == _rows(jobs.latest_per_id(pop.select(*jobs.POPULARITY_COLUMNS)))


def test_hourly_counts_count_late_rows(spark, tmp_path):
    pop = spark.read.parquet(f"{_root('sf0.01')}/popularity_primitives.parquet")
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    _arrive(pop, source, 3, [1])
    jobs.run_available(jobs.start_hourly_counts(spark, source, work, max_files_per_trigger=1))
    _arrive(pop, source, 3, [2, 0])
    jobs.run_available(jobs.start_hourly_counts(spark, source, work, max_files_per_trigger=1))
    expected = (pop.groupBy(F.date_trunc("hour", F.timestamp_seconds("calculated_at"))
                            .alias("window_start"), "external_popularity_source")
                .agg(F.count("*").alias("rows")))
    assert _rows(jobs.hourly_counts_table(spark, work)) == _rows(expected)


def test_page_landing_matches_batch_extract(spark, tmp_path):
    resp = spark.read.parquet(f"{_root('odd')}/api_responses.parquet")
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    _arrive(resp, source, 3, [2])
    jobs.run_available(jobs.start_page_landing(spark, source, work, max_files_per_trigger=1))
    _arrive(resp, source, 3, [0, 1])
    jobs.run_available(jobs.start_page_landing(spark, source, work, max_files_per_trigger=1))
    recs = jobs.landed_page_records(spark, work).where(F.col("resource") == "games")
    got = api_pages.typed_records(recs, api_pages.GAME_RECORD_SCHEMA)
    expected = api_pages.game_records_of(resp).drop("_dlt_load_id")
    assert _rows(got) == _rows(expected)


def test_watermark_drops_rows_of_closed_windows(spark, tmp_path):
    # Made-up measurements: the second file moves the watermark past 10:00,
    # so a third file's row for 09:xx arrives after its window closed.
    base = 1_700_000_000 - 1_700_000_000 % 3600
    cols = "id BIGINT, external_popularity_source BIGINT, calculated_at BIGINT"
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    spark.createDataFrame([(1, 1, base + 60), (2, 1, base + 120)], cols) \
        .coalesce(1).write.mode("append").parquet(source)
    jobs.run_available(jobs.start_watermarked_windows(spark, source, work, "30 minutes"))
    spark.createDataFrame([(3, 1, base + 3 * 3600)], cols).coalesce(1).write.mode("append").parquet(source)
    jobs.run_available(jobs.start_watermarked_windows(spark, source, work, "30 minutes"))
    spark.createDataFrame([(4, 1, base + 300)], cols).coalesce(1).write.mode("append").parquet(source)
    jobs.run_available(jobs.start_watermarked_windows(spark, source, work, "30 minutes"))
    spark.createDataFrame([(5, 1, base + 6 * 3600)], cols).coalesce(1).write.mode("append").parquet(source)
    jobs.run_available(jobs.start_watermarked_windows(spark, source, work, "30 minutes"))
    rows = {r["rows"] for r in spark.read.parquet(os.path.join(work, "windows"))
            .where(F.col("window_start") == F.timestamp_seconds(F.lit(base))).collect()}
    assert rows == {2}

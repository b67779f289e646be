"""The paged data source reads every record exactly once, for any number of
partitions and any total, and stops at the first empty page."""

from __future__ import annotations

import json
import os

import pytest

from ludex.sources import paged


def make_fetcher(total: int, page_size: int = 500):
    # Made-up records: {"id": i} for i in 0..total-1, served 500 to a page.
    def fetch(offset: int):
        if offset >= total:
            return []
        return [{"id": i} for i in range(offset, min(offset + page_size, total))]
    return fetch


@pytest.mark.parametrize("total", [0, 499, 500, 501, 1701])
@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_every_record_once(spark, total, partitions):
    df = paged.read_pages(spark, make_fetcher(total), partitions=partitions,
                          name=f"paged_test_{total}_{partitions}")
    ids = [json.loads(r["record"])["id"] for r in df.collect()]
    assert sorted(ids) == list(range(total))


def test_stored_pages_round_trip(spark, tmp_path):
    folder = tmp_path / "pages"
    folder.mkdir()
    for offset in (0, 500):
        (folder / f"{offset}.json").write_text(
            json.dumps([{"id": offset + i} for i in range(500 if offset == 0 else 3)]))
    (folder / "1000.json").write_text("[]")
    df = paged.read_pages(spark, paged.stored_page_fetcher(str(folder)), partitions=2,
                          name="paged_test_files")
    assert sorted(json.loads(r["record"])["id"] for r in df.collect()) == \
        list(range(500)) + [500, 501, 502]


def test_replay_of_landed_pages(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = paged.scan_paged_source(spark, root)
    from ludex.sources import api_pages
    assert df.count() == api_pages.extract_api_pages(spark, root).count()


def test_a_stream_of_pages_goes_on_where_it_stopped(spark, tmp_path):
    """Pages of three made-up records; the last page grows between runs."""
    folder, seen = tmp_path / "pages", []
    folder.mkdir()
    for run, total in enumerate((4, 4, 5, 20)):
        for offset in range(0, total, 3):
            (folder / f"{offset}.json").write_text(
                json.dumps([{"id": i} for i in range(offset, min(offset + 3, total))]))
        stream = paged.stream_pages(spark, paged.stored_page_fetcher(f"file://{folder}"), page_size=3,
                                    partitions=2, name="paged_test_stream")
        (stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
         .option("checkpointLocation", str(tmp_path / "checkpoint"))
         .trigger(availableNow=True).start().awaitTermination())
        seen.append(sorted(json.loads(r["record"])["id"]
                           for r in spark.read.parquet(str(tmp_path / "out")).collect()))
    assert seen == [list(range(n)) for n in (4, 4, 5, 20)]

"""A Spark data source that reads a paged JSON API by offset.

The API returns pages of up to ``page_size`` records and has no total count:
reading stops at the first empty page.  Partition ``i`` of ``n`` reads pages
``i``, ``i + n``, ``i + 2n``, ... until one is empty, so the partitions read
disjoint pages in parallel and every record is read exactly once.  Read as a
stream, the source remembers how many records it has read.

Pages come from a *fetcher*: a callable ``fetch(offset) -> list | None``
(None or an empty list ends the partition).  :func:`stored_page_fetcher`
reads pages that were stored as files, ``<folder>/<offset>.json``, which is
how landed responses are replayed and how the source is tested; a live HTTP
fetcher plugs in the same way.  Cap ``numPartitions`` for rate-limited APIs.

The classes are created by :func:`paged_source`, so they are shipped to the
Python workers by value together with the fetcher.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGED_SCHEMA = "page_offset BIGINT, position INT, record STRING"


def stored_page_fetcher(folder: str) -> Callable[[int], list | None]:
    """Pages stored as ``<folder>/<offset>.json`` files holding a JSON array.

    The folder is a path or a URI of a file system or object store that every
    executor reaches.
    """
    def fetch(offset: int):
        import json
        import posixpath

        from pyarrow import fs
        system, path = fs.FileSystem.from_uri(folder)
        page = posixpath.join(path, f"{offset}.json")
        if system.get_file_info(page).type == fs.FileType.NotFound:
            return None
        with system.open_input_stream(page) as file:
            return json.loads(file.read())
    return fetch


def paged_source(fetch: Callable[[int], list | None], page_size: int = 500,
                 name: str = "paged_json"):
    """A DataSource class reading pages from ``fetch`` (see module docs)."""
    import json

    from pyspark.sql.datasource import (
        DataSource,
        DataSourceReader,
        DataSourceStreamReader,
        InputPartition,
    )

    def rows(offset, records, low=0, high=page_size):
        for position, record in enumerate(records[low:high], low):
            yield offset, position, json.dumps(record, separators=(",", ":"), ensure_ascii=False)

    class PageStride(InputPartition):
        def __init__(self, index: int, stride: int):
            self.index = index
            self.stride = stride

    class PagedReader(DataSourceReader):
        def __init__(self, options):
            self.partitions_wanted = int(options.get("numPartitions", 4))

        def partitions(self):
            n = max(1, self.partitions_wanted)
            return [PageStride(i, n) for i in range(n)]

        def read(self, partition):
            page = partition.index
            while records := fetch(page * page_size):
                yield from rows(page * page_size, records, 0, None)
                page += partition.stride

    class RecordRange(InputPartition):
        def __init__(self, start: int, end: int):
            self.start = start
            self.end = end

    class PagedStream(DataSourceStreamReader):
        """New records of a growing API; the offset is the number of records read."""

        def __init__(self, options):
            self.partitions_wanted = max(1, int(options.get("numPartitions", 4)))
            self.full = 0  # pages known to be full

        def initialOffset(self):
            return {"records": 0}

        def latestOffset(self):
            def size(page):
                return len(fetch(page * page_size) or [])
            # Pages are full up to the last one: leap ahead, then halve the gap.
            low, step = self.full, 1
            while size(low + step - 1) >= page_size:
                low, step = low + step, 2 * step
            high = low + step - 1
            while low < high:
                middle = (low + high) // 2
                low, high = (middle + 1, high) if size(middle) >= page_size else (low, middle)
            self.full = low
            return {"records": low * page_size + size(low)}

        def partitions(self, start, end):
            start, end = start["records"], end["records"]
            pages = -(-end // page_size) - start // page_size
            step = page_size * -(-pages // self.partitions_wanted)
            cuts = range(start // page_size * page_size, end, step) if pages > 0 else []
            return [RecordRange(max(start, low), min(end, low + step)) for low in cuts]

        def read(self, partition):
            for page in range(partition.start // page_size, -(-partition.end // page_size)):
                offset = page * page_size
                yield from rows(offset, fetch(offset) or [], max(partition.start - offset, 0),
                                partition.end - offset)

    class PagedSource(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return PAGED_SCHEMA

        def reader(self, schema):
            return PagedReader(self.options)

        def streamReader(self, schema):
            return PagedStream(self.options)

    return PagedSource


def read_pages(spark: SparkSession, fetch: Callable[[int], list | None], page_size: int = 500,
               partitions: int = 4, name: str = "paged_json") -> DataFrame:
    """Register the paged source for ``fetch`` and read it."""
    spark.dataSource.register(paged_source(fetch, page_size, name))
    return spark.read.format(name).option("numPartitions", str(partitions)).load()


def stream_pages(spark: SparkSession, fetch: Callable[[int], list | None], page_size: int = 500,
                 partitions: int = 4, name: str = "paged_json") -> DataFrame:
    """Read the paged source as a stream that goes on where it stopped.

    The checkpoint holds how many records were read, so a restart neither loses
    nor repeats any, also where the last page has grown since.
    """
    spark.dataSource.register(paged_source(fetch, page_size, name))
    return spark.readStream.format(name).option("numPartitions", str(partitions)).load()


def store_pages(responses: DataFrame, folder: str, resource: str) -> str:
    """Store the counted 200 pages of one resource as ``<offset>.json`` files
    under ``folder/<resource>`` (one small file per page, as fetched)."""
    from ludex.sources.api_pages import counted_responses
    target = posixpath.join(folder, resource)
    pages = counted_responses(responses, [resource]).select("request_offset", "body")

    def write_partition(rows):
        from pyarrow import fs
        system, path = fs.FileSystem.from_uri(target)
        system.create_dir(path)
        for row in rows:
            with system.open_output_stream(posixpath.join(path, f"{row['request_offset']}.json")) as file:
                file.write(row["body"].encode())

    pages.foreachPartition(write_partition)
    return target


def scan_paged_source(spark: SparkSession, root: str, resource: str = "games") -> DataFrame:
    """Replay the stored API pages of one resource through the paged source."""
    from ludex.session import run_folder
    from ludex.sources.catalog import Catalog
    responses = Catalog(spark, root).table("api_responses")
    target = store_pages(responses, run_folder(spark, "pages"), resource)
    return read_pages(spark, stored_page_fetcher(target)).withColumn("resource", F.lit(resource))

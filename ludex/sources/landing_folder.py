"""Finding loads among the files of a landing folder.

A landing folder has one folder ``<table>/<load id>/`` per load, and a load is
finished once that folder holds ``_SUCCESS``.  Spark's readers hide such marker
files, so the folder is listed through the file system that Spark itself uses,
whatever store it is.  The listing has one entry per load, not per file.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ludex.session import matching_paths
from ludex.sources.catalog import LANDED_TABLES, load_number
from ludex.sources.landing import SUCCESS_FILE


@dataclass(frozen=True)
class FoundLoad:
    """One load folder of a table."""

    load_id: str
    path: str
    finished: bool


def found_loads(spark: SparkSession, root: str,
                tables: Iterable[str] = LANDED_TABLES) -> dict[str, list[FoundLoad]]:
    """The loads of each table in ascending order, finished or not.

    Folders whose names are not numbers are left out.
    """
    root = root.rstrip("/")
    finished = {p.rsplit("/", 1)[0] for p in matching_paths(spark, f"{root}/*/*/{SUCCESS_FILE}")}
    loads: dict[str, list[FoundLoad]] = {t: [] for t in tables}
    for path in matching_paths(spark, f"{root}/*/*"):
        table, load_id = path.split("/")[-2:]
        if table in loads and load_number(load_id) is not None:
            loads[table].append(FoundLoad(load_id, path, path in finished))
    for found in loads.values():
        found.sort(key=lambda x: (load_number(x.load_id), x.load_id))
    return loads


def read_load(spark: SparkSession, load: FoundLoad) -> DataFrame | None:
    """The rows of a load; ``None`` if its folder has no data files."""
    if not [p for p in matching_paths(spark, f"{load.path}/*") if p.rsplit("/", 1)[1][0] not in "_."]:
        return None
    return spark.read.parquet(load.path)

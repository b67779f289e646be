"""Reading the landed catalog tables and choosing their loads.

Every landed table keeps all of its loads side by side, each row stamped with
its load id ``<epoch seconds>.<fraction>`` in ``_dlt_load_id``.  Loads are
ordered by numeric value, never as text: ``'1772424005.10'`` equals
``'1772424005.1'`` and is less than ``'1772424005.2'``.

The list of loads of a table is computed once per ``Catalog`` with a single
``groupBy('_dlt_load_id').count()`` job.  It is bounded by the number of daily
loads, so it is the one thing collected to the driver; it yields

* the newest (and previous) load, which then filters the table with a literal
  predicate that Parquet can push down and use to skip row groups, and
* the row count of each load, which proves the size bound of a lookup table
  before it is broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD_ID = "_dlt_load_id"

# The landed tables of the catalog.
GAMES = "games"
POPULARITY = "popularity_primitives"
GENRES = "genres"
PLATFORMS = "platforms"
GAME_TYPES = "game_types"
GAME_STATUSES = "game_statuses"
POPULARITY_TYPES = "popularity_types"
EXTERNAL_GAME_SOURCES = "external_game_sources"
LANDED_TABLES = (GAMES, POPULARITY, POPULARITY_TYPES, EXTERNAL_GAME_SOURCES,
                 GAME_STATUSES, GAME_TYPES, GENRES, PLATFORMS)
LOOKUP_TABLES = (GENRES, PLATFORMS, GAME_TYPES, GAME_STATUSES, POPULARITY_TYPES,
                 EXTERNAL_GAME_SOURCES)
# Label column of each lookup table.
LOOKUP_LABELS = {GENRES: "name", PLATFORMS: "name", GAME_TYPES: "type",
                 GAME_STATUSES: "status", POPULARITY_TYPES: "name",
                 EXTERNAL_GAME_SOURCES: "name"}

# Lookups up to this many rows in their chosen load are broadcast to every
# task; larger ones are left to the planner (sort-merge, or a runtime switch
# to broadcast by adaptive execution).
LOOKUP_BROADCAST_MAX_ROWS = 200_000


def load_number(load_id: str | None) -> Decimal | None:
    """Numeric value of a load id, or None when it is not a number."""
    if load_id is None:
        return None
    try:
        value = Decimal(load_id.strip())
    except (InvalidOperation, AttributeError):
        return None
    return value if value.is_finite() else None


@dataclass(frozen=True)
class Load:
    """One load of a table: its numeric value, the id texts and row count."""

    number: Decimal
    ids: tuple[str, ...]
    rows: int

    @property
    def id(self) -> str:
        return self.ids[0]


class Catalog:
    """The landed tables under one folder, one Parquet dataset per table.

    ``tables`` may supply some or all tables as DataFrames instead (stored
    catalog tables, or rows built in a test); the others are read from
    ``path_template`` under ``root`` (one dataset per table: a file, or a
    folder of files with ``"{root}/{name}"``).
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 fmt: str = "parquet", tables: Mapping[str, DataFrame] | None = None,
                 path_template: str = "{root}/{name}.{fmt}"):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.fmt = fmt
        self.path_template = path_template
        self._loads: dict[str, list[Load]] = {}
        self._frames: dict[str, DataFrame] = dict(tables or {})
        self._given = set(self._frames)

    # -- raw tables -------------------------------------------------------
    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name!r} was not given and the catalog has no folder")
        return self.path_template.format(root=self.root, name=name, fmt=self.fmt)

    def has(self, name: str) -> bool:
        """Whether the table was given (existence of files is not checked)."""
        return name in self._frames or self.root is not None

    def table(self, name: str) -> DataFrame:
        """Every landed row of a table, all loads."""
        if name not in self._frames:
            self._frames[name] = self.spark.read.format(self.fmt).load(self.path(name))
        return self._frames[name]

    # -- loads ------------------------------------------------------------
    def loads(self, name: str) -> list[Load]:
        """The table's loads in ascending numeric order (non-numeric ids are
        left out)."""
        if name not in self._loads:
            self.prefetch(name)
        if name not in self._loads:
            raise KeyError(f"table {name!r} was not given and the catalog has no folder")
        return self._loads[name]

    def prefetch(self, *names: str) -> Catalog:
        """List the loads of several tables in one job: their grouped counts
        are stacked, so the scans run side by side and share one shuffle.
        A catalog lists each table once; a new catalog sees new data.
        """
        todo = [n for n in dict.fromkeys(names) if n not in self._loads and self.has(n)]
        if not todo:
            return self
        counted = None
        for n in todo:
            part = (self.table(n).groupBy(F.col(LOAD_ID).alias("load_id")).count()
                    .withColumn("table_name", F.lit(n)))
            counted = part if counted is None else counted.unionByName(part)
        grouped: dict[str, dict[Decimal, list]] = {n: {} for n in todo}
        for row in counted.collect():
            number = load_number(row["load_id"])
            if number is not None:
                grouped[row["table_name"]].setdefault(number, []).append(row)
        for n in todo:
            self._loads[n] = [
                Load(number, tuple(sorted(r["load_id"] for r in group)),
                     sum(r["count"] for r in group))
                for number, group in sorted(grouped[n].items())
            ]
        return self

    def as_of(self, load: Load) -> Catalog:
        """The catalog as it stood after ``load``: later loads are left out."""
        past = Catalog(self.spark, self.root, self.fmt, self._frames, self.path_template)
        past._loads = {name: [x for x in loads if x.number <= load.number]
                       for name, loads in self._loads.items()}
        return past

    def at(self, loads: Mapping[str, str]) -> Catalog:
        """The catalog as it was when these were the newest loads of its tables.

        Tables that are not named are without rows.
        """
        past = self.replacing({})
        past._loads = {name: [x for x in self.loads(name) if name in loads
                              and x.number <= load_number(loads[name])] for name in self._loads}
        return past

    def replacing(self, tables: Mapping[str, DataFrame]) -> Catalog:
        """The catalog with a part of some tables' rows; its loads stay as listed."""
        other = Catalog(self.spark, self.root, self.fmt, {**self._frames, **tables},
                        self.path_template)
        other._loads = dict(self._loads)
        return other

    def newest_load(self, name: str) -> Load | None:
        loads = self.loads(name)
        return loads[-1] if loads else None

    def previous_load(self, name: str) -> Load | None:
        loads = self.loads(name)
        return loads[-2] if len(loads) > 1 else None

    def rows_of(self, name: str, load: Load | None) -> DataFrame:
        """Rows of one load (no rows when the load is None)."""
        df = self.table(name)
        if load is None:
            return df.where(F.lit(False))
        return df.where(F.col(LOAD_ID).isin(list(load.ids)))

    def newest(self, name: str) -> DataFrame:
        """Rows of the table's numerically greatest load."""
        return self.rows_of(name, self.newest_load(name))

    def previous(self, name: str) -> DataFrame:
        """Rows of the load before the newest one."""
        return self.rows_of(name, self.previous_load(name))

    def lookup_is_small(self, name: str, load: Load | None = None) -> bool:
        """Whether a lookup load's row count, known from the load listing, is
        within the broadcast bound."""
        load = load if load is not None else self.newest_load(name)
        return load is not None and load.rows <= LOOKUP_BROADCAST_MAX_ROWS

    def lookup(self, name: str, load: Load | None = None) -> DataFrame:
        """A lookup table's newest (or given) load, broadcast when its row
        count, known from the load listing, is within the bound."""
        load = load if load is not None else self.newest_load(name)
        df = self.rows_of(name, load)
        if self.lookup_is_small(name, load):
            return F.broadcast(df)
        return df

"""Stored tables: full rebuilds with descriptions.

A :class:`TableStore` keeps tables as Parquet folders under one location in
the shared folder and registers them in the session catalog.  Every rebuild
writes a fresh version folder first and only then points the catalog table at
it, so a failed write raises and leaves the previous version readable (a
plain overwrite of the same path would leave it empty).  The table itself stays
in the catalog, so readers meet the old or the new version and never a missing
table; only a table whose columns change their types or places is made anew.
"""

from __future__ import annotations

import hashlib
import posixpath
from concurrent.futures import ThreadPoolExecutor
import re
import time
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ludex.session import shared_dir

# Prefix of the table properties that name the loads a table was built from.
SOURCE_LOAD = "source_load."


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableStore:
    """Stored tables under ``location``, registered in ``database``."""

    def __init__(self, spark: SparkSession, location: str, database: str):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(f"invalid database name {database!r}")
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} "
                  f"LOCATION {_quote(self.location)}")

    def qualified(self, name: str) -> str:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
            raise ValueError(f"invalid table name {name!r}")
        return f"{self.database}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def location_of(self, name: str) -> str | None:
        if not self.exists(name):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for row in rows:
            if row["col_name"] == "Location":
                return row["data_type"]
        return None

    def overwrite(self, name: str, df: DataFrame, description: str | None = None,
                  column_descriptions: Mapping[str, str] | None = None,
                  partition_by: Sequence[str] = (), fmt: str = "parquet",
                  options: Mapping[str, str] | None = None,
                  source_loads: Mapping[str, str] | None = None) -> DataFrame:
        """Replace a table's contents with ``df`` (new columns accepted) and
        return the stored table.

        ``source_loads`` names the load of each table that ``df`` was built from;
        :meth:`source_loads` returns them.

        Descriptions of columns that the table does not have are rejected.
        """
        column_descriptions = dict(column_descriptions or {})
        unknown = set(column_descriptions) - set(df.columns)
        if unknown:
            raise ValueError(f"descriptions for unknown columns: {sorted(unknown)}")
        version = posixpath.join(self.location, name,
                                 f"v{time.time_ns()}-{uuid.uuid4().hex[:8]}")
        writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(version)
        if partition_by or not self._repoint(name, version, df.schema, description,
                                             column_descriptions, fmt, source_loads or {}):
            self._register(name, version, df.schema, description, column_descriptions,
                           partition_by, fmt, source_loads or {})
        return self.read(name)

    def replace_partition(self, name: str, df: DataFrame, column: str, value: str) -> None:
        """Replace the rows of a table whose text ``column`` is ``value`` by ``df``.

        The other partitions stay as they are; the table is made if it is missing.
        """
        part = posixpath.join(self.location, name, f"p{time.time_ns()}-{uuid.uuid4().hex[:8]}")
        df.write.parquet(part)
        qualified, spec = self.qualified(name), f"PARTITION (`{column}` = {_quote(value)})"
        if not self.exists(name):
            fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
            self.spark.sql(f"CREATE TABLE {qualified} ({fields}, `{column}` STRING) USING parquet "
                           f"PARTITIONED BY (`{column}`) "
                           f"LOCATION {_quote(posixpath.join(self.location, name))}")
        self.spark.sql(f"ALTER TABLE {qualified} ADD IF NOT EXISTS {spec} LOCATION {_quote(part)}")
        self.spark.sql(f"ALTER TABLE {qualified} {spec} SET LOCATION {_quote(part)}")

    def source_loads(self, name: str) -> dict[str, str]:
        """The loads a table was built from, by source table."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        return {r["key"].removeprefix(SOURCE_LOAD): r["value"] for r in rows
                if r["key"].startswith(SOURCE_LOAD)}

    def current(self, name: str, loads: Mapping[str, str], build: Callable[[], DataFrame],
                description: str | None = None) -> DataFrame:
        """A stored table, built anew if it was not built from exactly these ``loads``."""
        if not self.exists(name) or self.source_loads(name) != dict(loads):
            self.overwrite(name, build(), description, source_loads=loads)
        return self.read(name)

    def _repoint(self, name, version, schema: StructType, description, column_descriptions,
                 fmt, source_loads) -> bool:
        """Point an existing table at ``version``; false if it has to be made anew.

        New columns may only follow the existing ones.  The loads are recorded
        last: if this is cut short, the table counts as outdated, not as current.
        """
        if not self.exists(name):
            return False
        qualified = self.qualified(name)
        rows = [(r["col_name"], r["data_type"]) for r in
                self.spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()]
        names = [name for name, _ in rows]
        about = dict(rows[names.index("# Detailed Table Information"):])
        old = self.read(name).schema.fields
        same = [(f.name, f.dataType.simpleString()) for f in old] == [
            (f.name, f.dataType.simpleString()) for f in schema.fields[:len(old)]]
        if "# Partition Information" in names or about.get("Provider") != fmt or not same:
            return False
        for field in schema.fields[len(old):]:
            column = field.name.replace("`", "``")
            self.spark.sql(f"ALTER TABLE {qualified} ADD COLUMNS "
                           f"(`{column}` {field.dataType.simpleString()})")
        outdated = self.source_loads(name)
        if outdated:
            self.spark.sql(f"ALTER TABLE {qualified} UNSET TBLPROPERTIES IF EXISTS (" + ", ".join(
                _quote(SOURCE_LOAD + t) for t in outdated) + ")")
        self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION {_quote(version)}")
        self.spark.catalog.refreshTable(qualified)
        if (description or None) != (about.get("Comment") or None):
            self.spark.sql(f"COMMENT ON TABLE {qualified} IS "
                           + (_quote(description) if description else "NULL"))
        comments = {f.name: f.metadata.get("comment", "") for f in old}
        for field in schema.fields:
            comment = column_descriptions.get(field.name, field.metadata.get("comment", ""))
            if comment != comments.get(field.name, ""):
                column = field.name.replace("`", "``")
                self.spark.sql(f"ALTER TABLE {qualified} ALTER COLUMN `{column}` "
                               f"COMMENT {_quote(comment)}")
        if source_loads:
            self.spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES (" + ", ".join(
                f"{_quote(SOURCE_LOAD + t)} = {_quote(load)}" for t, load in source_loads.items())
                + ")")
        return True

    def _register(self, name, version, schema: StructType, description,
                  column_descriptions, partition_by, fmt, source_loads) -> None:
        qualified = self.qualified(name)
        fields = [StructField(f.name, f.dataType, f.nullable,
                              {**f.metadata, "comment": column_descriptions[f.name]}
                              if f.name in column_descriptions else f.metadata)
                  for f in schema.fields]
        # Partition columns come last in a partitioned table's schema.
        if partition_by:
            fields = ([f for f in fields if f.name not in partition_by]
                      + [f for f in fields if f.name in partition_by])
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        cols = ", ".join(
            "`" + f.name.replace("`", "``") + f"` {f.dataType.simpleString()}"
            + (f" COMMENT {_quote(f.metadata['comment'])}" if "comment" in f.metadata else "")
            for f in fields)
        ddl = f"CREATE TABLE {qualified} ({cols}) USING {fmt}"
        if partition_by:
            ddl += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
        ddl += f" LOCATION {_quote(version)}"
        if description:
            ddl += f" COMMENT {_quote(description)}"
        if source_loads:
            ddl += " TBLPROPERTIES (" + ", ".join(
                f"{_quote(SOURCE_LOAD + t)} = {_quote(load)}" for t, load in source_loads.items()) + ")"
        self.spark.sql(ddl)
        if partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {qualified}")

    def describe(self, name: str, description: str | None = None,
                 column_descriptions: Mapping[str, str] | None = None) -> None:
        """Attach a table description and column descriptions in place."""
        qualified = self.qualified(name)
        cols = set(self.read(name).columns)
        unknown = set(column_descriptions or {}) - cols
        if unknown:
            raise ValueError(f"descriptions for unknown columns: {sorted(unknown)}")
        if description is not None:
            self.spark.sql(f"COMMENT ON TABLE {qualified} IS {_quote(description)}")
        for col, text in (column_descriptions or {}).items():
            self.spark.sql(f"ALTER TABLE {qualified} ALTER COLUMN `{col}` "
                           f"COMMENT {_quote(text)}")

    def descriptions(self, name: str) -> dict[str, str | None]:
        """The stored table description (key ``''``) and column descriptions."""
        out: dict[str, str | None] = {}
        for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect():
            col = row["col_name"]
            if col == "Comment" and row["data_type"]:
                out[""] = row["data_type"]
        for field in self.spark.catalog.listColumns(self.qualified(name)):
            out[field.name] = field.description or None
        return out


def store_for(spark: SparkSession, root: str) -> TableStore:
    """The table store of the catalog landed under ``root``.

    It lives in the shared folder, one database per catalog folder, so several
    catalogs can be served from one session.
    """
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]
    location = posixpath.join(shared_dir(spark), "ludex", "warehouse", digest)
    return TableStore(spark, location, f"ludex_{digest}")


def run_concurrently(tasks: Mapping[str, callable], workers: int = 4) -> dict:
    """Run independent Spark actions from a few threads at once.

    Spark schedules jobs submitted from several threads side by side, so
    small independent writes (one per table) overlap instead of queueing.
    The first error is raised after all tasks have finished.
    """
    if len(tasks) <= 1 or workers <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        results, errors = {}, []
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except Exception as exc:
                errors.append(exc)
    if errors:
        raise errors[0]
    return results

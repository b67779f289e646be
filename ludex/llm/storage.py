"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludex.session import run_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    This computes ``df`` once, however often it is read, and cuts its lineage:
    the files outlive a lost executor.  They stay until the shared folder is
    cleaned, since the returned DataFrame reads them later.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Column types inferred from every fetched record, and tables widened to fit.

A field's type is merged over all its values, so one deviating value is enough:
whole numbers and other numbers give DOUBLE, and any other mix gives text.
Merging the fetched types with those of the landed table tells how the table
has to grow before the records can join it; no column ever narrows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from ludex.plans.tables import run_concurrently, store_for
from ludex.sources import api_pages
from ludex.sources.catalog import LOAD_ID, Catalog

WHOLE = ("BIGINT", "INT", "SMALLINT", "TINYINT")
NUMBERS = ("DOUBLE", "FLOAT", "DECIMAL")
TYPES = {"BIGINT": LongType(), "DOUBLE": DoubleType(), "BOOLEAN": BooleanType(),
         "STRING": StringType()}


def value_type(value: Column) -> Column:
    """Column type of one JSON value; NULL for a JSON null.

    Whole numbers beyond 64 bits are DOUBLE; arrays and objects are text.
    """
    found = F.schema_of_variant(value)
    return (F.when(found == "VOID", None).when(found.isin(*WHOLE), "BIGINT")
            .when(found == "BOOLEAN", "BOOLEAN").when(found.rlike("^(DOUBLE|FLOAT|DECIMAL)"), "DOUBLE")
            .otherwise("STRING"))


def merged_type(types: Column) -> Column:
    """The type that holds every value of the given types (nulls are left out)."""
    known = F.array_distinct(F.array_compact(types))
    return (F.when(F.size(known) == 0, None).when(F.size(known) == 1, known[0])
            .when(F.forall(known, lambda t: t.isin("BIGINT", "DOUBLE")), "DOUBLE").otherwise("STRING"))


def fetched_types(responses: DataFrame) -> DataFrame:
    """``resource``, ``field`` and the type merged over all its fetched values."""
    records = api_pages.page_records(api_pages.counted_responses(responses))
    fields = responses.sparkSession.sql(
        "SELECT resource, key AS field, value FROM {records}, "
        "LATERAL variant_explode(try_parse_json(record))", records=records)
    return (fields.select("resource", "field", value_type(F.col("value")).alias("type"))
            .where(F.col("type").isNotNull()).groupBy("resource", "field")
            .agg(merged_type(F.collect_set("type")).alias("fetched_type")))


def stored_type(data_type: str) -> str:
    """The name that value types use for a column's type."""
    name = data_type.upper()
    if name in WHOLE:
        return "BIGINT"
    return "DOUBLE" if name.startswith(NUMBERS) else name if name == "BOOLEAN" else "STRING"


def widened_types(cat: Catalog, resources: list[str]) -> DataFrame:
    """Fetched, stored and merged type of each resource's fields and columns."""
    stored = [(r, f.name, stored_type(f.dataType.simpleString()))
              for r in resources for f in cat.table(r).schema if f.name != LOAD_ID]
    columns = cat.spark.createDataFrame(
        stored, "resource STRING, field STRING, stored_type STRING")
    return (fetched_types(cat.table(api_pages.RESPONSES))
            .join(columns, ["resource", "field"], "full_outer")
            .select("resource", "field", "fetched_type", "stored_type",
                    merged_type(F.array("fetched_type", "stored_type")).alias("merged_type")))


def with_fetched_records(landed: DataFrame, records: DataFrame, types: dict[str, str],
                         load_id: str) -> DataFrame:
    """The landed rows and the fetched ``records`` in one table of the merged types.

    Nested values are JSON text; where a column mixes kinds, text stays as it is
    and other values are JSON text.  A key that differs from a column only in case
    gets a number behind its name.
    """
    old = [c for c in landed.columns if c != LOAD_ID]
    fields = [*old, *sorted(set(types) - set(old))]
    names = api_pages.column_names(fields)
    schema = StructType()
    for field in fields:
        schema = schema.add(field, TYPES[types[field]])
    new = records.select(F.from_json("record", schema).alias("r")).select("r.*").toDF(*names)
    kept = landed.select(*[F.col(c).cast(types[c]).alias(c) for c in old], LOAD_ID)
    return kept.unionByName(new.withColumn(LOAD_ID, F.lit(load_id)), allowMissingColumns=True)


def widen_source_types(spark: SparkSession, root: str,
                       load_id: str = api_pages.FETCH_LOAD_ID) -> DataFrame:
    """Infer the types of the stored fetch and store it beside the earlier loads.

    Each resource becomes the stored table ``<resource>_widened``.  Returns the
    fetched, stored and merged type of every field.
    """
    cat, store = Catalog(spark, root), store_for(spark, root)
    responses = cat.table(api_pages.RESPONSES)
    resources = [r["resource"] for r in responses.select("resource").distinct().collect()]
    types = store.overwrite("source_types", widened_types(cat, resources),
                            "Fetched, stored and merged column type of each source field.")
    merged: dict[str, dict[str, str]] = {r: {} for r in resources}
    for row in types.collect():  # one row for each field of the API
        merged[row["resource"]][row["field"]] = row["merged_type"]
    records = api_pages.page_records(api_pages.counted_responses(responses))
    run_concurrently({r: (lambda r=r: store.overwrite(f"{r}_widened", with_fetched_records(
        cat.table(r), records.where(F.col("resource") == r), merged[r], load_id)))
        for r in resources})
    return types

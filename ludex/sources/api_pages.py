"""Stored responses of the paged catalog API, turned into records.

The daily fetch stores one row per HTTP request: ``resource``,
``request_offset``, ``request_limit``, ``fetched_at``, ``http_status`` and
``body``.  A 200 body is a JSON array of up to ``request_limit`` records; a
failed request carries an error object and is retried at the same offset;
an offset may be fetched twice.  Only the latest-fetched 200 response of an
offset counts, and each element of its array is one record.

Records are split out of a body with ``from_json(body, 'array<string>')``,
which keeps every element as JSON text, and typed with ``from_json`` against
a declared schema: nested objects and arrays stay JSON text, a whole-number
rating still becomes DOUBLE, and keys a schema does not know can be added as
text columns.  Everything runs per row inside the JVM; nothing is collected
but the set of distinct record keys, which is bounded by the API's fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ludex.sources.catalog import Catalog

RESPONSES = "api_responses"
GAMES_RESOURCE = "games"
LOOKUP_RESOURCES = ("genres", "platforms", "game_types", "game_statuses",
                    "popularity_types", "external_game_sources")
# The load id the stored fetch of 2026-03-04 lands under.
FETCH_LOAD_ID = "1772596803.771204"

# Declared types of the game records, in landing order.
GAME_RECORD_SCHEMA = (
    "id BIGINT, name STRING, slug STRING, summary STRING, first_release_date BIGINT, "
    "created_at BIGINT, updated_at BIGINT, cover STRING, parent_game BIGINT, url STRING, "
    "game_type BIGINT, game_status BIGINT, genres STRING, platforms STRING, hypes BIGINT, "
    "rating DOUBLE, rating_count BIGINT, total_rating DOUBLE, total_rating_count BIGINT, "
    "aggregated_rating DOUBLE, aggregated_rating_count BIGINT, checksum STRING, "
    "version_title STRING")
# Declared types of the six lookup resources.
LOOKUP_RECORD_SCHEMAS = {
    "genres": "id BIGINT, name STRING, slug STRING, url STRING, created_at BIGINT, "
              "updated_at BIGINT",
    "platforms": "id BIGINT, name STRING, abbreviation STRING, slug STRING, "
                 "generation BIGINT, platform_family BIGINT",
    "game_types": "id BIGINT, type STRING",
    "game_statuses": "id BIGINT, status STRING",
    "popularity_types": "id BIGINT, name STRING, popularity_source BIGINT, updated_at BIGINT",
    "external_game_sources": "id BIGINT, name STRING",
}

JSON_KINDS = ("array", "boolean", "integer", "null", "number", "object", "string")


def counted_responses(responses: DataFrame, resources: Sequence[str] | None = None) -> DataFrame:
    """Per (resource, request_offset), the 200 response fetched last.

    The winner of each offset is chosen on (fetched_at, request_id) alone and
    the responses are then kept by their unique request id, so page bodies
    never travel through the aggregation.
    """
    ok = responses.where(F.col("http_status") == 200)
    if resources is not None:
        ok = ok.where(F.col("resource").isin(list(resources)))
    winners = (ok.groupBy("resource", "request_offset")
               .agg(F.max(F.struct("fetched_at", "request_id")).alias("_w"))
               .select(F.col("_w.request_id").alias("request_id")))
    return (ok.join(winners, "request_id", "left_semi")
            .select("resource", "request_offset", "fetched_at", "request_id", "body"))


def page_records(pages: DataFrame, keep: Sequence[str] = ("resource",)) -> DataFrame:
    """One row per element of each page body, as JSON text in ``record``."""
    return pages.select(*keep, F.explode(F.from_json("body", "array<string>"))
                        .alias("record"))


def record_keys(records: DataFrame) -> list[str]:
    """Distinct top-level keys of the records (a bounded set of field names)."""
    rows = (records.select(F.explode(F.json_object_keys("record")).alias("k"))
            .distinct().collect())
    return sorted(r["k"] for r in rows)


def column_names(keys: Sequence[str]) -> list[str]:
    """A column name for each record key: the key itself, with a number behind
    it where an earlier column has that name in another case."""
    names: dict[str, str] = {}
    for key in keys:
        name, n = key, 1
        while name.lower() in names:
            n += 1
            name = f"{key}_{n}"
        names[name.lower()] = name
    return list(names.values())


def typed_records(records: DataFrame, schema: StructType | str,
                  extra_keys: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Records typed by ``schema`` (a struct or DDL text); ``extra_keys``
    become text columns; ``keep`` names columns of ``records`` kept in front."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    known = {f.name for f in schema.fields}
    full = StructType(list(schema.fields) + [StructField(k, StringType(), True)
                                             for k in extra_keys if k not in known])
    typed = records.select(*keep, F.from_json("record", full).alias("r")).select(*keep, "r.*")
    return typed.toDF(*keep, *column_names(full.names))


def game_records_of(responses: DataFrame, load_id: str = FETCH_LOAD_ID,
                    extra_keys: Sequence[str] = ()) -> DataFrame:
    """Flat game records of the counted pages, stamped with ``load_id``."""
    pages = counted_responses(responses, [GAMES_RESOURCE])
    recs = page_records(pages)
    return (typed_records(recs, GAME_RECORD_SCHEMA, extra_keys)
            .withColumn("_dlt_load_id", F.lit(load_id)))


def lookup_records_of(responses: DataFrame, load_id: str = FETCH_LOAD_ID) -> DataFrame:
    """Records of the lookup resources: id, label (name, type or status) and
    the whole record as JSON text."""
    pages = counted_responses(responses.where(F.col("resource") != GAMES_RESOURCE))
    recs = page_records(pages)
    parsed = F.from_json("record", "id BIGINT, name STRING, type STRING, status STRING")
    return recs.select(
        "resource",
        parsed.getField("id").alias("id"),
        F.coalesce(parsed.getField("name"), parsed.getField("type"),
                   parsed.getField("status")).alias("label"),
        "record",
        F.lit(load_id).alias("_dlt_load_id"))


def page_fetch_audit_of(responses: DataFrame) -> DataFrame:
    """Per resource: requests, failures, pages, repeated pages, records,
    distinct record ids, repeated records and whether paging ended on an
    empty page."""
    per_resource = responses.groupBy("resource").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("http_status") != 200).alias("failed"),
        F.countDistinct(F.when(F.col("http_status") == 200, F.col("request_offset")))
        .alias("pages"))
    repeated = (responses.where(F.col("http_status") == 200)
                .groupBy("resource", "request_offset").count()
                .groupBy("resource")
                .agg(F.count_if(F.col("count") > 1).alias("repeated_pages")))
    counted = counted_responses(responses)
    last_page = counted.groupBy("resource").agg(
        F.max_by("body", "request_offset").alias("_last_body"))
    recs = page_records(counted).select(
        "resource", F.get_json_object("record", "$.id").alias("_rid"))
    rec_stats = recs.groupBy("resource").agg(
        F.count("*").alias("records"), F.countDistinct("_rid").alias("distinct_ids"))
    return (per_resource
            .join(repeated, "resource", "left")
            .join(rec_stats, "resource", "left")
            .join(last_page, "resource", "left")
            .select(
                "resource",
                F.col("requests").cast("bigint"),
                F.col("failed").cast("bigint"),
                F.col("pages").cast("bigint"),
                F.coalesce("repeated_pages", F.lit(0)).cast("bigint").alias("repeated_pages"),
                F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
                (F.coalesce("records", F.lit(0)) - F.coalesce("distinct_ids", F.lit(0)))
                .cast("bigint").alias("repeated_records"),
                F.coalesce(F.size(F.from_json("_last_body", "array<string>")) == 0,
                           F.lit(False)).alias("ended_empty")))


def _json_kind(variant_type: Column, raw: Column) -> Column:
    """JSON kind of a value from its variant type and its text; numbers
    written without fraction or exponent are 'integer'."""
    t = F.upper(variant_type)
    return (F.when(t == "VOID", "null")
            .when(t == "BOOLEAN", "boolean")
            .when(t == "STRING", "string")
            .when(t.startswith("ARRAY"), "array")
            .when(t.startswith("OBJECT"), "object")
            .when(raw.rlike(r"^-?[0-9]+$"), "integer")
            .otherwise("number"))


def api_schema_drift_of(responses: DataFrame) -> DataFrame:
    """Every top-level record key per resource with the JSON kinds of its
    values, how many records carry it and how many records there are."""
    recs = page_records(counted_responses(responses)).withColumn(
        "_rec", F.monotonically_increasing_id())
    spark = responses.sparkSession
    parsed = recs.select("resource", "_rec", F.parse_json("record").alias("record"),
                         F.from_json("record", "map<string,string>").alias("texts"))
    fields = spark.sql(
        "SELECT resource, _rec, key AS field, schema_of_variant(value) AS vtype, "
        "element_at(texts, key) AS raw "
        "FROM {parsed}, LATERAL variant_explode(record)", parsed=parsed)
    per_field = fields.groupBy("resource", "field").agg(
        F.array_sort(F.collect_set(_json_kind(F.col("vtype"), F.col("raw")))).alias("kinds"),
        F.count_distinct("_rec").alias("records_with_field"))
    totals = recs.groupBy("resource").agg(F.count("*").alias("records_total"))
    return (per_field.join(totals, "resource")
            .select("resource", "field", "kinds",
                    F.col("records_with_field").cast("bigint"),
                    F.col("records_total").cast("bigint")))


# -- queries over a catalog folder --------------------------------------------
def _responses(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).table(RESPONSES)


def extract_api_pages(spark: SparkSession, root: str,
                      load_id: str = FETCH_LOAD_ID) -> DataFrame:
    return game_records_of(_responses(spark, root), load_id)


def extract_lookup_pages(spark: SparkSession, root: str,
                         load_id: str = FETCH_LOAD_ID) -> DataFrame:
    return lookup_records_of(_responses(spark, root), load_id)


def page_fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    return page_fetch_audit_of(_responses(spark, root))


def api_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return api_schema_drift_of(_responses(spark, root))


# -- reference SQL (DuckDB) over views named after the landed tables -----------------
PAGE_FETCH_AUDIT_SQL = """
WITH c AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY resource, request_offset
                                          ORDER BY fetched_at DESC, request_id DESC) AS rn
             FROM api_responses WHERE http_status = 200) WHERE rn = 1),
recs AS (SELECT resource, unnest(from_json(body, '["JSON"]')) AS rec FROM c),
rs AS (SELECT resource, count(*) AS records,
         count(DISTINCT CASE WHEN json_type(rec, '$.id') <> 'NULL'
                             THEN json_extract_string(rec, '$.id') END) AS distinct_ids
       FROM recs GROUP BY resource),
base AS (SELECT resource, count(*) AS requests,
           count(*) FILTER (WHERE http_status <> 200) AS failed,
           count(DISTINCT request_offset) FILTER (WHERE http_status = 200) AS pages
         FROM api_responses GROUP BY resource),
rep AS (SELECT resource, count(*) FILTER (WHERE n > 1) AS repeated_pages
        FROM (SELECT resource, request_offset, count(*) AS n FROM api_responses
              WHERE http_status = 200 GROUP BY 1, 2) GROUP BY resource),
last AS (SELECT resource, arg_max(body, request_offset) AS last_body FROM c GROUP BY resource)
SELECT b.resource, b.requests, b.failed, b.pages,
  coalesce(rep.repeated_pages, 0) AS repeated_pages, coalesce(rs.records, 0) AS records,
  coalesce(rs.distinct_ids, 0) AS distinct_ids,
  coalesce(rs.records, 0) - coalesce(rs.distinct_ids, 0) AS repeated_records,
  coalesce(json_array_length(last.last_body) = 0, false) AS ended_empty
FROM base b LEFT JOIN rep USING (resource) LEFT JOIN rs USING (resource)
LEFT JOIN last USING (resource)
"""


def _extract_sql() -> str:
    typed = []
    for part in GAME_RECORD_SCHEMA.split(","):
        name, kind = part.split()
        path = f"'$.{name}'"
        if name in ("cover", "genres", "platforms"):
            typed.append(f"CASE WHEN coalesce(json_type(rec, {path}), 'NULL') = 'NULL' THEN NULL "
                         f"ELSE CAST(json_extract(rec, {path}) AS VARCHAR) END AS {name}")
        elif kind == "STRING":
            typed.append(f"json_extract_string(rec, {path}) AS {name}")
        else:
            sql_type = "DOUBLE" if kind == "DOUBLE" else "BIGINT"
            typed.append(f"CAST(json_extract(rec, {path}) AS {sql_type}) AS {name}")
    return f"""
WITH c AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY resource, request_offset
                                          ORDER BY fetched_at DESC, request_id DESC) AS rn
             FROM api_responses WHERE http_status = 200 AND resource = 'games') WHERE rn = 1),
recs AS (SELECT unnest(from_json(body, '["JSON"]')) AS rec FROM c)
SELECT {', '.join(typed)}, '{FETCH_LOAD_ID}' AS _dlt_load_id FROM recs
"""


EXTRACT_API_PAGES_SQL = _extract_sql()

API_SCHEMA_DRIFT_SQL = """
WITH c AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY resource, request_offset
                                          ORDER BY fetched_at DESC, request_id DESC) AS rn
             FROM api_responses WHERE http_status = 200) WHERE rn = 1),
recs AS (SELECT resource, row_number() OVER () AS rid, rec
         FROM (SELECT resource, unnest(from_json(body, '["JSON"]')) AS rec FROM c)),
totals AS (SELECT resource, count(*) AS records_total FROM recs GROUP BY resource),
fields AS (SELECT resource, rid, rec, unnest(json_keys(rec)) AS field FROM recs),
kinds AS (SELECT resource, rid, field,
            CASE json_type(rec, '$."' || field || '"')
              WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
              WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array'
              WHEN 'OBJECT' THEN 'object' WHEN 'DOUBLE' THEN 'number'
              ELSE 'integer' END AS kind
          FROM fields)
SELECT k.resource, k.field, list_sort(list_distinct(list(k.kind))) AS kinds,
  count(DISTINCT k.rid) AS records_with_field, any_value(t.records_total) AS records_total
FROM kinds k JOIN totals t USING (resource) GROUP BY k.resource, k.field
"""

EXTRACT_LOOKUP_PAGES_SQL = f"""
WITH c AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY resource, request_offset
                                          ORDER BY fetched_at DESC, request_id DESC) AS rn
             FROM api_responses WHERE http_status = 200 AND resource <> 'games') WHERE rn = 1),
recs AS (SELECT resource, unnest(from_json(body, '["JSON"]')) AS rec FROM c)
SELECT resource, CAST(json_extract(rec, '$.id') AS BIGINT) AS id,
  coalesce(json_extract_string(rec, '$.name'), json_extract_string(rec, '$.type'),
           json_extract_string(rec, '$.status')) AS label,
  CAST(rec AS VARCHAR) AS record, '{FETCH_LOAD_ID}' AS _dlt_load_id
FROM recs
"""

"""Ingest: captured database changes, versioned customer records, text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.changes import ROW_KEY, as_events, current_rows, route, table_columns
from tidelog.operators.compaction import latest_per_key
from tidelog.plans.common import table
from tidelog.session import new_work_dir
from tidelog.sources import avro, tables
from tidelog.sources.files import read_text_lines, split_key_value
from tidelog.sources.sinks import write_routed

CAPTURE_COLUMNS = ["position", "server", "db_name", "table_name", "op", "row_id", "before", "after", "captured_at"]
# Databases whose changes are captured by default.
DEFAULT_DATABASES = ["storefront"]


def change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured row changes, each log position once."""
    return table(spark, tables_dir, "change_events").select(*CAPTURE_COLUMNS).distinct()


def cdc_capture_routing(spark: SparkSession, tables_dir: str, databases: list[str] | None = None, target: str | None = None) -> DataFrame:
    """Changes of allowed databases with their ``server.database.table`` topic.

    The rows are written out, one folder per topic, under ``target`` (by
    default a new folder under the checkpoint root).  A target that exists is
    refused, so no rerun can double its rows.
    """
    routed = route(change_events(spark, tables_dir), databases or DEFAULT_DATABASES)
    write_routed(routed, target or new_work_dir(spark, "routed"))
    return routed


CDC_CAPTURE_ROUTING_SQL = """
SELECT DISTINCT server || '.' || db_name || '.' || table_name AS topic, position, row_id, op, before, after
FROM change_events WHERE db_name IN ('storefront')
"""


def cdc_current_state(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the captured changes into a target table keyed by database, table and row.

    The merge is idempotent: rerunning it over the same changes leaves the
    target unchanged.  Returns the target's new state.
    """
    path = target or new_work_dir(spark, "cdc-state")
    events = change_events(spark, tables_dir).select(*ROW_KEY, "op", "after", "position")
    return tables.merge(spark, path, events, current_rows, current_as_input=as_events)


CDC_CURRENT_STATE_SQL = """
SELECT db_name, table_name, row_id, after AS row_json, position FROM (
  SELECT * FROM (SELECT DISTINCT * FROM change_events) WHERE op IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY db_name, table_name, row_id ORDER BY position DESC) = 1
) WHERE op <> 'd'
"""


def captured_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and column names of every captured table, rebuilt from its changes."""
    return table_columns(current_rows(change_events(spark, tables_dir)))


CAPTURED_TABLE_PROFILE_SQL = """
WITH cur AS (
  SELECT db_name, table_name, row_id, after FROM (
    SELECT * FROM (SELECT DISTINCT * FROM change_events) WHERE op IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY db_name, table_name, row_id ORDER BY position DESC) = 1
  ) WHERE op <> 'd'
), names AS (
  SELECT DISTINCT db_name, table_name, unnest(json_keys(after)) AS name FROM cur
)
SELECT c.db_name, c.table_name, c.row_count, COALESCE(n.column_names, []) AS column_names FROM
  (SELECT db_name, table_name, count(*) AS row_count FROM cur GROUP BY ALL) c
  LEFT JOIN (SELECT db_name, table_name, list_sort(list(name)) AS column_names FROM names GROUP BY ALL) n
  USING (db_name, table_name)
"""

CUSTOMER_COLUMNS = ["id", "name", "email", "phone", "schema_version", "written_at"]


def customer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records as written, under either schema version."""
    return table(spark, tables_dir, "customer_records")


def as_version_2(records: DataFrame) -> DataFrame:
    """Version 1 records read as version 2: the added phone takes its default ''."""
    phone = F.when(F.col("schema_version") == 1, F.lit("")).otherwise(F.col("phone"))
    return records.withColumn("phone", phone).select(*CUSTOMER_COLUMNS)


def evolve_customer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All customer records as one version-2 table."""
    return as_version_2(customer_records(spark, tables_dir))


EVOLVE_CUSTOMER_SCHEMA_SQL = """
SELECT id, name, email, CASE WHEN schema_version = 1 THEN '' ELSE phone END AS phone, schema_version, written_at
FROM customer_records
"""


def validate_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field of the version-2 schema, rows that cannot meet it (null where required)."""
    r = customer_records(spark, tables_dir)
    v1 = F.col("schema_version") == 1
    counts = r.agg(
        F.count_if(F.col("id").isNull()).alias("id"),
        F.count_if(F.col("name").isNull()).alias("name"),
        F.count_if(F.col("email").isNull()).alias("email"),
        F.count_if(F.col("phone").isNull() & ~v1).alias("phone"),
    )
    return counts.unpivot([], ["id", "name", "email", "phone"], "field", "violations")


VALIDATE_REQUIRED_FIELDS_SQL = """
SELECT * FROM (
  SELECT count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE name IS NULL) AS name,
    count(*) FILTER (WHERE email IS NULL) AS email, count(*) FILTER (WHERE phone IS NULL AND schema_version <> 1) AS phone
  FROM customer_records
) UNPIVOT (violations FOR field IN (id, name, email, phone))
"""


def versioned_customer_roundtrip(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write each record under its schema version as Avro, then read all back as version 2.

    Records with a null required field are rejected (and reported with the
    field) instead of written.  Returns the rows read back.  A ``work_dir`` that
    already holds records is refused, so no rerun can double them.
    """
    base = work_dir or new_work_dir(spark, "customers-avro")
    records = customer_records(spark, tables_dir)
    rejects = None
    for version, schema in avro.CUSTOMER_SCHEMAS.items():
        part = records.where(F.col("schema_version") == version)
        bad = avro.write_avro(part, schema, f"{base}/v{version}")
        rejects = bad if rejects is None else rejects.unionByName(bad)
    rejects.write.parquet(f"{base}/rejected")
    back = avro.read_avro(spark, f"{base}/v*", avro.CUSTOMER_V2)
    return back.select(*CUSTOMER_COLUMNS)


VERSIONED_CUSTOMER_ROUNDTRIP_SQL = """
SELECT id, name, email, CASE WHEN schema_version = 1 THEN '' ELSE phone END AS phone, schema_version, written_at
FROM customer_records
WHERE name IS NOT NULL AND email IS NOT NULL AND (schema_version = 1 OR phone IS NOT NULL)
"""

# Order of preference between records of the same id.
UPSERT_ORDER = ["written_at", "schema_version", "email", "name"]


def customer_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Upsert customer records into a table keyed by id; the latest written record wins.

    Ties on the write time go to the larger schema version, then the greater
    email, then the greater name (nulls lowest).  The merge is idempotent.
    """
    path = target or new_work_dir(spark, "customers")
    incoming = as_version_2(customer_records(spark, tables_dir))

    def combine(both: DataFrame) -> DataFrame:
        return latest_per_key(both, ["id"], order=F.struct(*UPSERT_ORDER), tombstone=None).select(*CUSTOMER_COLUMNS)

    return tables.merge(spark, path, incoming, combine).select(*CUSTOMER_COLUMNS)


CUSTOMER_UPSERT_SQL = """
SELECT id, name, email, CASE WHEN schema_version = 1 THEN '' ELSE phone END AS phone, schema_version, written_at
FROM customer_records
QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, schema_version DESC, email DESC NULLS LAST, name DESC NULLS LAST) = 1
"""


def kv_lines_ingest(spark: SparkSession, tables_dir: str, sep: str = ":") -> DataFrame:
    """Key:value lines turned into keyed records (empty lines give none)."""
    lines = table(spark, tables_dir, "ingest_lines").select("file_name", "line_no", "value")
    return split_key_value(lines, sep).select("file_name", "line_no", "key", "value")


KV_LINES_INGEST_SQL = """
SELECT file_name, line_no,
  CASE WHEN strpos(value, ':') > 0 THEN substr(value, 1, strpos(value, ':') - 1) END AS key,
  CASE WHEN strpos(value, ':') > 0 THEN substr(value, strpos(value, ':') + 1) ELSE value END AS value
FROM ingest_lines WHERE value <> ''
"""


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the text files in ``folder``, numbered per file from 1."""
    return read_text_lines(spark, folder)


# The source tables a capture job profiles before it starts.
SOURCE_TABLES = [
    "click_log",
    "update_log",
    "count_log",
    "offset_commits",
    "consume_times",
    "change_events",
    "customer_records",
    "ingest_lines",
    "ip_blocklist",
]


def _profile_sql() -> str:
    # Column lists are those of the tables as delivered.
    columns = {
        "click_log": ["key", "value", "topic", "partition", "offset", "timestamp"],
        "update_log": ["key", "value", "topic", "partition", "offset", "timestamp"],
        "count_log": ["key", "value", "topic", "partition", "offset", "timestamp"],
        "offset_commits": ["group_id", "topic", "partition", "committed_offset", "committed_at", "metadata"],
        "consume_times": ["group_id", "topic", "partition", "offset", "polled_at", "finished_at"],
        "change_events": CAPTURE_COLUMNS,
        "customer_records": ["id", "name", "email", "phone", "schema_version", "written_at"],
        "ingest_lines": ["file_name", "line_no", "value"],
        "ip_blocklist": ["prefix", "added_at", "source"],
    }
    parts = [
        f"SELECT '{t}' AS table_name, count(*) AS row_count, {[c for c in cols]} AS column_names FROM {t}"
        for t, cols in columns.items()
    ]
    return "\nUNION ALL\n".join(parts)


def table_profile(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Row count and column names (in table order) of each source table."""
    parts = []
    for name in names or SOURCE_TABLES:
        df = table(spark, tables_dir, name)
        cols = F.array(*[F.lit(c) for c in df.columns])
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count", cols.alias("column_names")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_PROFILE_SQL = _profile_sql()

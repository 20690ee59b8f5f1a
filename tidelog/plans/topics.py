"""Reading, replaying and re-publishing topics."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.clicks import CLICK_FIELDS, STRING_FIELDS, metric_name
from tidelog.functions.text import CSV_OPTIONS, DEFAULT_RECORD_TEMPLATE, csv_line, format_record, json_object
from tidelog.operators import clicks as ops
from tidelog.operators.ordering import running_count, sequence_numbers, top_n_per_key
from tidelog.operators.udfs import action_and_one, map_key_values
from tidelog.plans.clickstream import register_click_view
from tidelog.plans.common import CLICKS_CTE_SQL, click_log
from tidelog.session import new_work_dir
from tidelog.sources.sinks import keep_report, publish, read_published
from tidelog.sources.topics import RECORD_ID, distinct_records, fetch_records, filter_from_positions, read_topic, seek, table_path

log = logging.getLogger(__name__)

# Arrival order of a topic: envelope time, then partition, then offset.
ARRIVAL = ["timestamp", "partition", "offset", "topic"]
ENVELOPE_SQL = 'key, value, topic, "partition", "offset", "timestamp"'


def _arrival():
    return [F.col(c).asc_nulls_first() for c in ARRIVAL]


def topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record of the topic with its envelope."""
    return distinct_records(click_log(spark, tables_dir))


TOPIC_SCAN_SQL = f"SELECT DISTINCT {ENVELOPE_SQL} FROM click_log"


def seeking_consumer(spark: SparkSession, tables_dir: str, partition: int = 3, offset: int = 1000) -> DataFrame:
    """Records of one partition from an offset onward (the filter reaches the scan)."""
    return distinct_records(seek(click_log(spark, tables_dir), partition, offset))


SEEKING_CONSUMER_SQL = f'SELECT DISTINCT {ENVELOPE_SQL} FROM click_log WHERE "partition" = 3 AND "offset" >= 1000'


def first_records(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n records by offset, then partition."""
    log_df, order = click_log(spark, tables_dir), ["offset", "partition", "topic"]
    # A top-n: each task keeps its own first n identities, and only those are merged.
    ids = log_df.select(*RECORD_ID).distinct().orderBy(*order).limit(n)
    # n rows, so they are broadcast and the log is scanned without a shuffle.
    return fetch_records(log_df, F.broadcast(ids)).orderBy(*order)


FIRST_RECORDS_SQL = f"""
SELECT {ENVELOPE_SQL} FROM (SELECT DISTINCT {ENVELOPE_SQL} FROM click_log) ORDER BY "offset", "partition", topic LIMIT 20
"""


def tail_records(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n highest-offset records of every partition."""
    log_df = click_log(spark, tables_dir)
    ids = top_n_per_key(log_df.select(*RECORD_ID).distinct(), ["topic", "partition"], [F.col("offset").desc()], n)
    return fetch_records(log_df, ids)


TAIL_RECORDS_SQL = f"""
SELECT {ENVELOPE_SQL} FROM (SELECT DISTINCT {ENVELOPE_SQL} FROM click_log)
QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset" DESC) <= 10
"""

# Default start positions: records that arrived before this instant were read.
DEFAULT_START_BEFORE = "2025-06-08 00:00:00Z"


def start_positions(log_df: DataFrame, before: str = DEFAULT_START_BEFORE) -> DataFrame:
    """Per partition, one past the largest offset of records earlier than ``before``
    (the smallest offset when there is none)."""
    early = F.col("timestamp") < F.to_timestamp(F.lit(before))
    return log_df.groupBy("topic", "partition").agg(
        F.coalesce(F.max(F.when(early, F.col("offset"))) + 1, F.min("offset")).alias("start_offset")
    )


def start_position_read(spark: SparkSession, tables_dir: str, at: str = "latest", positions: DataFrame | None = None) -> DataFrame:
    """Replay from the beginning (``earliest``) or from saved start positions (``latest``)."""
    log_df = click_log(spark, tables_dir)
    if at == "earliest":
        return distinct_records(log_df)
    if at != "latest":
        raise ValueError("at must be 'earliest' or 'latest'")
    pos = positions if positions is not None else start_positions(log_df)
    return distinct_records(filter_from_positions(log_df, pos))


START_POSITION_READ_SQL = f"""
WITH p AS (
  SELECT topic, "partition", COALESCE(max("offset") FILTER (WHERE "timestamp" < TIMESTAMPTZ '2025-06-08 00:00:00+00') + 1,
    min("offset")) AS s FROM click_log GROUP BY ALL
)
SELECT DISTINCT l.key, l.value, l.topic, l."partition", l."offset", l."timestamp"
FROM click_log l JOIN p USING (topic, "partition") WHERE l."offset" >= p.s
"""


def console_format(spark: SparkSession, tables_dir: str, template: str = DEFAULT_RECORD_TEMPLATE, show: int = 20, target: str | None = None) -> DataFrame:
    """Each record rendered as a text line from a template.

    All lines are written to ``target`` (by default a new folder under the checkpoint
    root); the console shows the first ``show`` of them.
    """
    records = distinct_records(click_log(spark, tables_dir))
    lines = records.select("partition", "offset", format_record(template).alias("line"))
    lines = keep_report(lines, target or new_work_dir(spark, "console"))
    if show:
        print_lines(lines, show)
    return lines


def print_lines(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` formatted lines on the driver's console."""
    for row in df.select("line").limit(n).collect():
        print(row.line)


CONSOLE_FORMAT_SQL = """
SELECT DISTINCT "partition", "offset", topic || ' [' || "partition" || '] at offset ' || "offset" || ': key ' || COALESCE(key, '')
  || ': ' || COALESCE(value, '') || ' (' || COALESCE(octet_length(encode(value)), 0) || ' bytes)' AS line
FROM click_log
"""


def payload_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and total UTF-8 bytes of keys and values (null counts 0)."""
    records = distinct_records(click_log(spark, tables_dir).select("topic", "partition", "offset", "key", "value"))
    return records.agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("key")), F.lit(0)).cast("bigint").alias("key_bytes"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
    ).withColumn("total_bytes", F.col("key_bytes") + F.col("value_bytes"))


PAYLOAD_BYTES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM click_log)
SELECT count(*) AS messages, CAST(COALESCE(sum(octet_length(encode(key))), 0) AS BIGINT) AS key_bytes,
  CAST(COALESCE(sum(octet_length(encode(value))), 0) AS BIGINT) AS value_bytes,
  CAST(COALESCE(sum(octet_length(encode(key))), 0) + COALESCE(sum(octet_length(encode(value))), 0) AS BIGINT) AS total_bytes
FROM r
"""


def partition_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First offset and next offset of every partition."""
    return (
        click_log(spark, tables_dir)
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("next_offset"))
    )


PARTITION_POSITIONS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS next_offset FROM click_log GROUP BY ALL
"""


def key_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic, partition and key (a null key is a key of its own)."""
    ids = distinct_records(click_log(spark, tables_dir).select("topic", "partition", "offset", "key"))
    return ids.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("records"))


KEY_DISTRIBUTION_SQL = """
SELECT topic, "partition", key, count(*) AS records
FROM (SELECT DISTINCT topic, "partition", "offset", key FROM click_log) GROUP BY ALL
"""


def traffic_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A ``traffic.<domain>`` counter per non-null record key."""
    ids = distinct_records(click_log(spark, tables_dir).select("topic", "partition", "offset", "key"))
    counts = ids.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("value"))
    return counts.select(metric_name(F.col("key")).alias("metric"), "value")


TRAFFIC_COUNTERS_SQL = """
SELECT 'traffic.' || replace(key, '.', '_') AS metric, count(*) AS value
FROM (SELECT DISTINCT topic, "partition", "offset", key FROM click_log) WHERE key IS NOT NULL GROUP BY key
"""


def _published(spark: SparkSession, rows: DataFrame, target: str | None) -> DataFrame:
    """``rows`` after they were appended to an output topic, by default a new one, as read from it."""
    target = target or new_work_dir(spark, "published")
    publish(rows, target)
    return read_published(spark, target)


def clickstream_json_publish(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Valid click events published as JSON values keyed by domain."""
    c = ops.clicks(click_log(spark, tables_dir), validity=True).where("is_valid")
    rows = c.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("domain").alias("key"),
        json_object(*[F.col(f) for f in CLICK_FIELDS]).alias("value"),
    )
    return _published(spark, rows, target)


def clickstream_csv_publish(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Valid click events published as CSV lines keyed by their sequence number in arrival order."""
    c = ops.clicks(click_log(spark, tables_dir), envelope=["timestamp"], rename={"timestamp": "arrived"}, validity=True)
    c = c.where("is_valid").select(
        "topic",
        "partition",
        "offset",
        "arrived",
        csv_line(*[F.col(f) for f in CLICK_FIELDS]).alias("value"),
    )
    order = [F.col(c).asc_nulls_first() for c in ["arrived", "partition", "offset", "topic"]]
    numbered = sequence_numbers(c, order, out="seq", start=0)
    rows = numbered.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("seq").cast("string").alias("key"),
        "value",
    )
    return _published(spark, rows, target)


def foreach_numbering(
    spark: SparkSession, tables_dir: str, action: Callable[[object], None] | None = None
) -> DataFrame:
    """Number records in arrival order and run a side effect once per record.

    ``action`` gets each numbered row on the executors, partition by
    partition; by default the records handled are counted.  The numbering
    is materialised first, so the side effect and the returned rows see the
    same numbers.
    """
    records = distinct_records(click_log(spark, tables_dir))
    numbered = sequence_numbers(records, _arrival(), out="seq")
    handled = spark.sparkContext.accumulator(0)

    def count(_row: object) -> None:
        handled.add(1)

    effect = action or count

    def each_partition(rows) -> None:
        for row in rows:
            effect(row)

    numbered.foreachPartition(each_partition)
    log.info("side effect ran for %d records", handled.value)
    return numbered.select("partition", "offset", "seq")


FOREACH_NUMBERING_SQL = """
SELECT "partition", "offset", row_number() OVER (ORDER BY "timestamp", "partition", "offset", topic) AS seq
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM click_log)
"""


def running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per record key after every record, in arrival order."""
    ids = distinct_records(click_log(spark, tables_dir).select("topic", "partition", "offset", "timestamp", "key"))
    out = running_count(ids, ["key"], _arrival())
    return out.select("partition", "offset", "key", "running_count")


RUNNING_COUNTS_SQL = """
SELECT "partition", "offset", key,
  count(*) OVER (PARTITION BY key ORDER BY "timestamp", "partition", "offset", topic ROWS UNBOUNDED PRECEDING) AS running_count
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", key FROM click_log)
"""


def domain_count_consumer(spark: SparkSession, tables_dir: str, reject_path: str | None = None) -> DataFrame:
    """Running count per payload domain after every valid record.

    Malformed records never stop the job: each is written, with its
    partition, offset, key and raw value, to the reject output
    (``reject_path``, which must be new; by default a folder under the checkpoint root).
    """
    c = ops.clicks(click_log(spark, tables_dir), envelope=["timestamp", "key", "value"], rename={"timestamp": "arrived"}, fields=["domain"], validity=True)
    rejected = c.where(~F.col("is_valid")).select("topic", "partition", "offset", "key", "value")
    target = reject_path or new_work_dir(spark, "rejects")
    rejected.write.parquet(target)
    log.info("skipped malformed records logged to %s", target)
    valid = c.where("is_valid").select("topic", "partition", "offset", "arrived", "domain")
    order = [F.col(x).asc_nulls_first() for x in ["arrived", "partition", "offset", "topic"]]
    return running_count(valid, ["domain"], order).select("partition", "offset", "domain", "running_count")


DOMAIN_COUNT_CONSUMER_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT "partition", "offset", domain,
  count(*) OVER (PARTITION BY domain ORDER BY env_ts, "partition", "offset", topic ROWS UNBOUNDED PRECEDING) AS running_count
FROM clicks WHERE is_valid
"""


def repartition_by_key(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Stable CRC-32 placement of each record's key into n partitions, numbered in arrival order.

    A null key is placed by the decimal text of its source offset.
    """
    ids = distinct_records(click_log(spark, tables_dir).select("topic", "partition", "offset", "timestamp", "key"))
    placed_on = F.coalesce(F.col("key"), F.col("offset").cast("string")).cast("binary")
    placed = ids.withColumn("new_partition", F.pmod(F.crc32(placed_on), F.lit(n)).cast("int"))
    numbered = running_count(placed, ["new_partition"], _arrival(), out="_n")
    return numbered.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "key",
        "new_partition",
        (F.col("_n") - 1).alias("new_offset"),
    )


def clickstream_batch_report(spark: SparkSession, tables_dir: str, show: bool = True, target: str | None = None) -> DataFrame:
    """The batch report job.

    Reads the whole topic, prints the record count, registers the parsed
    records as ``clickstream_view``, and returns impressions and cost
    statistics per domain computed with SQL over the view.  A 10% sample of the
    records and the per-domain, per-action ``COUNT(action)`` report are written
    whole to ``sample`` and ``domain_actions`` under ``target`` (by default a new
    folder under the checkpoint root); the console shows the first rows of each.
    """
    log_df = click_log(spark, tables_dir)
    view = register_click_view(spark, log_df, "clickstream_view")
    base = target or new_work_dir(spark, "batch-report")
    sample = keep_report(view.sample(fraction=0.1, seed=7), f"{base}/sample")
    actions = keep_report(
        spark.sql(
            "SELECT domain, action, COUNT(action) AS events FROM clickstream_view "
            "GROUP BY domain, action ORDER BY domain, action"
        ),
        f"{base}/domain_actions",
    )
    if show:
        print(f"records: {log_df.select('topic', 'partition', 'offset').distinct().count()}")
        sample.show(10, truncate=False)
        actions.orderBy("domain", "action").show(50, truncate=False)
    return spark.sql(
        "SELECT domain, COUNT(*) AS impressions, MIN(cost) AS min_cost, AVG(cost) AS avg_cost, "
        "MAX(cost) AS max_cost FROM clickstream_view GROUP BY domain"
    )


def udf_map(spark: SparkSession, tables_dir: str, fn: Callable[[str | None, str | None], tuple[str, int]] | None = None) -> DataFrame:
    """Map each record's (key, value) with a user function to a new key and integer value."""
    records = distinct_records(click_log(spark, tables_dir).select("topic", "partition", "offset", "key", "value"))
    return map_key_values(records, fn or action_and_one).select("partition", "offset", "new_key", "new_value")


UDF_MAP_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT "partition", "offset", CASE WHEN is_valid AND action IS NOT NULL AND action <> '' THEN action ELSE 'unknown' END AS new_key,
  1 AS new_value FROM clicks
"""

# Parquet codecs a topic dump can be written with ("none" writes uncompressed).
CODECS = ["none", "gzip", "snappy", "lz4", "zstd"]


def row_sums(rows: DataFrame, *totals: Column) -> tuple:
    """The number of rows and the sums of four hashes of each, whatever their order; then ``totals``, from the same pass."""
    # Hashing skips nulls, so each column also says whether it is one.
    cells = [c for name in sorted(rows.columns) for c in (F.col(name).isNull(), F.col(name))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(19, 0)")) for seed in range(4)]
    return tuple(rows.agg(F.count("*"), *sums, *totals).first())


def compare_multisets(written: DataFrame, read: DataFrame, sums: tuple[tuple, tuple] | None = None) -> tuple[int, int]:
    """Rows read, and distinct rows whose count differs between the two sides.

    Four 64-bit hashes of every row are summed on both sides, which moves no rows.  Equal sums
    mean equal multisets.  If they differ, one aggregation grouped by all columns (nulls equal) counts every
    distinct row on both sides.  ``sums`` are the :func:`row_sums` of both sides, if they are known already.
    """
    sums = sums or (row_sums(written), row_sums(read))
    if sums[0] == sums[1]:
        return sums[1][0], 0
    signed = written.withColumn("_side", F.lit(1)).unionByName(read.withColumn("_side", F.lit(-1)))
    per_row = signed.groupBy(*written.columns).agg(
        F.count_if(F.col("_side") == 1).alias("_written"), F.count_if(F.col("_side") == -1).alias("_read")
    )
    check = per_row.agg(F.sum("_read").alias("records"), F.count_if(F.col("_written") != F.col("_read")).alias("diff")).first()
    return int(check["records"] or 0), int(check["diff"])


def compressed_log_write(spark: SparkSession, tables_dir: str, codecs: list[str] | None = None, work_dir: str | None = None) -> DataFrame:
    """Write the whole log with each codec, read it back, and compare.

    ``same_rows`` compares both sides as multisets, column for column
    (:func:`compare_multisets`).  The log is summed up once for all codecs, and each copy is read back once, which
    also totals its rows and ``bytes``, the size of the files written.
    """
    base = work_dir or new_work_dir(spark, "codecs")
    original = spark.read.parquet(table_path(tables_dir, "click_log"))
    cols, written = original.columns, row_sums(original)
    file_sizes = F.sum(F.when(F.col("_metadata.row_index") == 0, F.col("_metadata.file_size")))  # each file has one first row
    rows = []
    for codec in codecs or CODECS:
        path = f"{base}/{codec}"
        original.write.option("compression", codec).parquet(path)
        back = spark.read.parquet(path)
        *read, size = row_sums(back, file_sizes)
        records, differing = compare_multisets(original, back.select(*cols), (written, tuple(read)))
        rows.append((codec, records, differing == 0, int(size or 0)))
    return spark.createDataFrame(rows, "codec string, records bigint, same_rows boolean, bytes bigint")


def publish_records(spark: SparkSession, tables_dir: str, target: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Append every distinct record's key and value of the keyed log to a topic, then read it back."""
    updates = distinct_records(read_topic(spark, table_path(tables_dir, "update_log")))
    target = target or new_work_dir(spark, "published")
    publish(updates.select("key", "value"), target, options=options or {"kafka.acks": "all", "kafka.retries": "5"})
    return read_published(spark, target).select("key", "value")


PUBLISH_RECORDS_SQL = f'SELECT key, value FROM (SELECT DISTINCT {ENVELOPE_SQL} FROM update_log)'


# The batch report returns the per-domain impressions and cost statistics.
CLICKSTREAM_BATCH_REPORT_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT domain, count(*) AS impressions, min(cost) AS min_cost, avg(cost) AS avg_cost, max(cost) AS max_cost
FROM clicks GROUP BY domain
"""


CLICK_SCHEMA_DDL = "timestamp BIGINT, ip STRING, user STRING, action STRING, domain STRING, campaign STRING, cost INT"


def clickstream_csv_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV publications of valid click events read back into typed fields with ``from_csv``.

    Checks the CSV round trip: every field, null and empty string included,
    comes back as it was written.
    """
    c = ops.clicks(click_log(spark, tables_dir), validity=True).where("is_valid")
    lines = c.select("partition", "offset", csv_line(*[F.col(f) for f in CLICK_FIELDS]).alias("line"))
    # An unquoted empty field is a null; a quoted one ("") is an empty string.
    # The reader maps the quoted form to a marker, turned back into "" below.
    marker = "\u0000empty\u0000"
    parsed = lines.select("partition", "offset", F.from_csv("line", CLICK_SCHEMA_DDL, {**CSV_OPTIONS, "emptyValue": marker}).alias("e"))
    fields = [
        F.when(F.col(f"e.{f}") == marker, F.lit("")).otherwise(F.col(f"e.{f}")).alias(f) if f in STRING_FIELDS else F.col(f"e.{f}")
        for f in CLICK_FIELDS
    ]
    return parsed.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), *fields)


CLICKSTREAM_CSV_PARSE_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT "partition" AS source_partition, "offset" AS source_offset, "timestamp", ip, "user", action, domain, campaign, cost
FROM clicks WHERE is_valid
"""
